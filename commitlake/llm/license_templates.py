"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text that identifies the license `label`. Matching ignores case and punctuation.

    A passage may differ slightly from it, except in the `anchors`: phrases, such as a version, that
    distinguish it from other licenses. Every verbatim occurrence of a `base` template is also counted.
    """

    label: str
    text: str
    anchors: tuple[str, ...] = ()
    base: bool = False


def _phrase_template(label: str, text: str, base: bool = False) -> Template:
    return Template(label, text, (text,), base)


# Names, SPDX identifiers, and standard notices and clauses of well-known licenses.
TEMPLATES = (
    _phrase_template("mit", "under the MIT License", base=True),
    Template(
        "apache-2", "Apache License, Version 2", ("apache", "version 2"), base=True
    ),
    _phrase_template("cc-by-nc", "CC BY-NC", base=True),
    _phrase_template("mit", "under the MIT Licence"),
    Template("mit", "under the terms of the MIT License", ("mit",)),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "apache-2",
        """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        ("apache org",),
    ),
    Template("gpl-2", "GNU General Public License, version 2", ("gnu general", "2")),
    Template("gpl-3", "GNU General Public License, version 3", ("gnu general", "3")),
    *(
        Template(
            f"gpl-{version}",
            f"""you can redistribute it and/or modify it under the terms of the GNU General Public License as published
            by the Free Software Foundation, either version {version} of the License""",
            ("gnu general", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Template("lgpl", "GNU Lesser General Public License", ("lesser general",)),
    Template("agpl", "GNU Affero General Public License", ("affero general",)),
    Template(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla", "2 0"),
    ),
    _phrase_template("mpl-2", "Mozilla Public License 2.0"),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted""",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered",),
    ),
    Template(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("attribution 4",),
    ),
    _phrase_template("cc-by", "CC BY 4.0"),
    _phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    _phrase_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    _phrase_template("cc-by-nd", "CC BY-ND"),
    _phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    _phrase_template("cc-by-sa", "CC BY-SA"),
    _phrase_template("cc0", "CC0 1.0 Universal"),
    _phrase_template("all-rights-reserved", "All rights reserved"),
    _phrase_template("mit", "SPDX-License-Identifier: MIT"),
    _phrase_template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    _phrase_template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    _phrase_template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    _phrase_template("bsd", "SPDX-License-Identifier: BSD"),
)
