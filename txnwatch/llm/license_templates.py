"""Template phrases commonly used to declare each license family."""

from __future__ import annotations

UNKNOWN = "unknown"

# Declaration phrases, with a placeholder for the license name.
PHRASE_TEMPLATES = (
    "licensed under {}",
    "licensed under the {}",
    "licensed under a {}",
    "released under {}",
    "released under the {}",
    "distributed under the {}",
    "available under {}",
    "available under the {}",
    "governed by the {}",
    "under the terms of the {}",
    "SPDX-License-Identifier: {}",
)

# Common names for each family. The UNKNOWN entries are placeholders for unlisted licenses.
LICENSE_NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": ("Apache License, Version 2.0", "Apache License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA",
        "CC BY-SA 4.0",
    ),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("ISC License", "ISC"),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT License", "MIT Licence", "MIT"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0", "Unlicense"),
    UNKNOWN: (
        "Example",
        "Example License",
        "Example Licence",
        "Example License, Version 2.0",
        "Example General Public License, version 3",
        "Example Community License 4.0",
        "separate agreement",
    ),
}

# Sentences from each family's standard notice. The UNKNOWN entries are negative examples.
NOTICES = {
    "AGPL": (
        "You should have received a copy of the GNU Affero General Public License along with this"
        " program.",
    ),
    "Apache": (
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the"
        " LICENSE file.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this"
        " program.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The MIT License (MIT)",
    ),
    "MPL": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "dedicated to the public domain",
        "This work is in the public domain.",
    ),
    UNKNOWN: (
        "Copyright (c) the authors.",
        "See the LICENSE file for details.",
        "All seats are reserved, and all visitors have the same rights.",
        "The general public may apply for a license under the terms of the act.",
        "The software is provided as is, without warranty of any kind, express or implied.",
        "They studied at MIT and later worked on the Apache web server under a creative director.",
    ),
}


def standard_templates() -> dict[str, list[str]]:
    """Return each family's notices and every phrase template formatted with each of its names."""
    return {
        family: [
            *NOTICES.get(family, ()),
            *(
                phrase.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for phrase in PHRASE_TEMPLATES
            ),
        ]
        for family in sorted({*LICENSE_NAMES, *NOTICES})
    }
