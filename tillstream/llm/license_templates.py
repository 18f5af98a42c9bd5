"""License notice templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The text of a license notice and the key phrases a match must contain verbatim.

    A template without key phrases requires an exact match: all its words must appear consecutively.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that explicitly name a license.
EXACT_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Standard notices and grants for common licenses. Matching tolerates minor rewording.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    *(
        Template(label, wording, (name, f"version {version}"))
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
        for wording in (
            f"under the {name}, version {version}",
            f"{name} as published by the Free Software Foundation, either version {version}",
        )
    ),
    Template(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        Template(
            label, f"a Creative Commons {terms} license", ("Creative Commons", terms)
        )
        for label, terms in (
            ("cc-by", "Attribution 4.0"),
            ("cc-by-sa", "Attribution-ShareAlike"),
            ("cc-by-nc", "Attribution-NonCommercial"),
            ("cc-by-nd", "Attribution-NoDerivatives"),
        )
    ),
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)

# SPDX tags found in source file headers, built from (label, SPDX identifier) pairs.
TAGS = tuple(
    Template(
        label, f"SPDX-License-Identifier: {name}", (f"SPDX-License-Identifier: {name}",)
    )
    for label, name in (
        ("mit", "MIT"),
        ("apache-2", "Apache-2"),
        ("bsd", "BSD"),
        ("isc", "ISC"),
        ("gpl-2", "GPL-2"),
        ("gpl-3", "GPL-3"),
        ("lgpl-2.1", "LGPL-2.1"),
        ("lgpl-3", "LGPL-3"),
        ("agpl-3", "AGPL-3"),
        ("mpl-2", "MPL-2"),
        ("unlicense", "Unlicense"),
    )
)

TEMPLATES = EXACT_PHRASES + NOTICES + TAGS
