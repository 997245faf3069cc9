"""Default templates for detecting license names and standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License wording and the `label` assigned to matching texts. All `key_phrases` must match word for word.

    A template without key phrases is a license name and must match in full.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common license families.
FAMILY_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Other names and short identifiers.
OTHER_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("isc", "ISC License"),
    Template("boost", "Boost Software License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of each license's standard notice.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("apache", "in compliance with"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        ("gnu general public", "free software foundation"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file",
        ("mozilla public",),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely",
        ("including commercial applications", "redistribute it freely"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
