"""Bot detection based on commit behaviour. Account names are never used as features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from commitlake.learning.models import with_probability
from commitlake.operators.joins import join_aggregate
from commitlake.sources.scratch import materialize, materialize_with_metric


def classify_bot_accounts(
    commits: DataFrame, contributors: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Predict a `bot_score` for every contributor with a commit, training on accounts of type Bot and User.

    Accounts whose id is divisible by `hold_out_every` form the holdout set for evaluation: they are
    scored but excluded from training.
    """
    accounts = contributors.selectExpr(
        "id AS contributor_id",
        "CASE type WHEN 'Bot' THEN true WHEN 'User' THEN false END AS labelled_bot",
        f"id % {hold_out_every:d} = 0 AS held_out",
    )
    training_label_expr = "if(held_out, NULL, labelled_bot) AS taught"
    account_features, (bot_count, user_count) = materialize_with_metric(
        accounts.selectExpr("*", training_label_expr).join(
            build_activity_features(commits), "contributor_id"
        ),
        "struct(count_if(taught), count_if(NOT taught))",
    )
    message_features = build_message_features(
        commits,
        account_features.select("contributor_id", "taught"),
        (bot_count + 1) / (bot_count + user_count + 2),
    )
    account_features = materialize(
        account_features.join(message_features, "contributor_id", "left")
        .selectExpr(
            *accounts.columns,
            "concat(features, nvl(wording, array(0F, 0F))) AS features",
        )
        .sortWithinPartitions("contributor_id")
    )
    training_data = account_features.filter("labelled_bot IS NOT NULL AND NOT held_out")
    training_data = training_data.selectExpr(
        "features", "double(labelled_bot) AS label"
    )
    return with_probability(account_features, training_data, "bot_score", 0.1).drop(
        "features"
    )


def build_message_features(
    commits: DataFrame, accounts: DataFrame, bot_prior: float
) -> DataFrame:
    """Build two `wording` features per account: the positive and negative bot log odds of its commit messages.

    Each word is scored by its smoothed log odds ratio against `bot_prior`, from the training labels
    (`taught`) of the accounts that use it. An account's own label is left out to avoid target leakage.
    """
    words = commits.selectExpr(
        "contributor_id", r"explode(regexp_extract_all(message, r'\p{L}+', 0)) AS word"
    )
    word_counts = words.groupBy(
        "contributor_id", xxhash64("word").alias("word")
    ).count()
    word_counts = materialize(join_aggregate(word_counts, accounts, "contributor_id"))
    label_counts = word_counts.groupBy("word").agg(
        F.expr("count_if(taught) AS bots"), F.expr("count_if(NOT taught) AS users")
    )
    bot_weight = f"(bots - int(taught <=> true)) / {bot_prior}D + 2"
    user_weight = f"(users - int(taught <=> false)) / {1 - bot_prior}D + 2"
    # Cast to decimal so that the sum is deterministic regardless of row order.
    weighted_log_odds = (
        f"cast(ln(({bot_weight}) / ({user_weight})) AS decimal(9,6)) * count"
    )
    feature_exprs = (
        f"float(sum({clamp_fn}({weighted_log_odds}, 0)) / (sum(count) + 1))"
        for clamp_fn in ("greatest", "least")
    )
    return (
        join_aggregate(word_counts, label_counts, "word")
        .groupBy("contributor_id")
        .agg(F.expr(f"array({', '.join(feature_exprs)}) AS wording"))
    )


def build_activity_features(commits: DataFrame) -> DataFrame:
    """Build each contributor's `features`: commit and repository counts, time of day, weekend ratio, message length.

    Ratios are smoothed by adding one to the denominator, which limits the influence of a single commit.
    """
    divide_by_smoothed_count = "/ (count(clock) + 1)"
    feature_exprs = [
        "ln(count(*))",
        "ln(count(DISTINCT repo_id))",
        f"sum(cos(clock)) {divide_by_smoothed_count}",
        f"sum(sin(clock)) {divide_by_smoothed_count}",
        f"hypot(sum(cos(clock)), sum(sin(clock))) {divide_by_smoothed_count}",
        f"count_if(on_weekend) {divide_by_smoothed_count}",
        "avg(size)",
        "stddev_pop(size)",
    ]
    return (
        commits.filter("contributor_id IS NOT NULL")
        .selectExpr(
            "*",
            "radians(pmod(unix_seconds(committed_at), 86400) / 240) AS clock",
            "weekday(committed_at) >= 5 AS on_weekend",
            "log1p(octet_length(message)) AS size",
        )
        .groupBy("contributor_id")
        .agg(
            F.expr(
                f"array({', '.join(f'float(nvl({expr}, 0))' for expr in feature_exprs)}) AS features"
            )
        )
    )
