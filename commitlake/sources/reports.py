"""Export datasets for downstream consumers as JSON Lines at the fixed path `<report folder>/<name>`."""

from uuid import uuid4

from pyspark.sql import DataFrame

from commitlake.sources import files

# Write nulls explicitly, and format timestamps as ISO 8601 instants with microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "mode": "FAILFAST",
}


def export(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a dataset's previous export, and return a DataFrame that reads the new one.

    Data is first written to a staging folder next to the output path. Each staged file then replaces
    the part file with the same number, so readers of a single-file export see either the old or the
    new version. Leftover part files from a larger export are emptied. Other files are left untouched.
    """
    spark = df.sparkSession
    output_path = f"{folder}/{name}"
    staging = files.ManagedFolder(spark, f"{folder}/_draft-{uuid4().hex}")
    try:
        df.write.options(**JSON_OPTIONS).json(f"{staging.path}/rows")
        staged_files = sorted(files.glob_paths(spark, f"{staging.path}/rows/part-*"))
        existing_file_count = sum(
            1 for _ in files.glob_paths(spark, f"{output_path}/part-{'[0-9]' * 6}.json")
        )
        for part_number in range(len(staged_files), existing_file_count):
            staged_files.append(f"{staging.path}/empty-{part_number}")
            files.write_text(spark, staged_files[-1], "")
        files.make_folder(spark, output_path)
        for part_number, file in enumerate(staged_files):
            files.replace(spark, file, f"{output_path}/part-{part_number:06d}.json")
    finally:
        staging.remove()
    return spark.read.schema(df.schema).options(**JSON_OPTIONS).json(output_path)
