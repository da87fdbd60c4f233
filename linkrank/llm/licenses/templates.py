"""License names and phrases, and the synthetic training paragraphs generated from them."""

import random
import re
from collections.abc import Iterator

# Labels for a paragraph with no license terms, and for a license notice outside the known families.
NONE, UNKNOWN = "none", "unknown"

# Common names for each license family.
LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "bsd": ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "cc-by": ["Creative Commons Attribution", "CC BY"],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
    ],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "mit": ["MIT License", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["Creative Commons Zero", "CC0", "Unlicense"],
}

# Phrases from standard license texts and file headers.
LICENSE_PHRASES = {
    "apache": ["you may not use this file except in compliance with the License"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "this permission notice shall be included in all copies or substantial portions of the Software",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": ["If a copy of the MPL was not distributed with this file"],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "public-domain": [
        "released into the public domain",
        "dedicated to the public domain",
        "is in the public domain",
    ],
}

TEMPLATES = {
    family: LICENSE_NAMES.get(family, []) + LICENSE_PHRASES.get(family, [])
    for family in sorted({*LICENSE_NAMES, *LICENSE_PHRASES})
}

# Format strings for license notices; the placeholder takes the license name.
_NOTICE_FORMATS = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "This Source Code Form is subject to the terms of the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]
_VERSION_SUFFIXES = [
    "",
    "",
    ", Version 2.0",
    ", version 3",
    " 4.0",
    " 4.0 International",
    " v2 or later",
]

# Licenses outside the known families, used as examples of the UNKNOWN class.
_OTHER_LICENSE_NAMES = """
    Academic Free, Artistic, Boost Software, Business Source, Common Development and Distribution, Eclipse Public,
    Educational Community, Elastic, European Union Public, GNU Free Documentation, ISC, LaTeX Project Public,
    Microsoft Public, Open Database, Open Font, Open Government, PostgreSQL, Python Software Foundation,
    Server Side Public, Zlib
"""

# Synthetic negative examples that share vocabulary with license notices.
_NEGATIVE_SENTENCES = [
    "She renewed her fishing license at the public office.",
    "The restaurant is licensed to sell wine and all tables are reserved.",
    "The Apache server released a new version last week.",
    "He studied computer science at MIT and wrote software for the library.",
    "Wir fahren mit dem Zug und alle kommen mit.",
    "Tous les jours elle parle de sa ville et de ses droits.",
    "Todos los niños tienen derechos.",
    "The general public is invited to the creative writing course.",
    "Human rights are subject to debate in the House of Commons.",
    "The prisoner was released under strict conditions.",
    "Admission is free of charge for any person under twelve.",
    "This work is the source of the following terms.",
    "Copy the file, run the program and check the binary code.",
    "The domain name is available and may not be used otherwise.",
    "The GNU compiler and the Mozilla browser also run on BSD.",
    "A 250 cc engine was built in Charlotte, NC, by an international team.",
    "Food was distributed without prior notice or written permission.",
    "The lesser of the two values is zero in this version.",
    "The attribution of the painting is in doubt, as the publication noted.",
    "You can use the forms provided and modify the content later.",
    "No part of the confidential report is dedicated to compliance.",
]


def _generate_notices(rng: random.Random) -> Iterator[tuple[str, str]]:
    other_names = [
        f"{name.strip()} License" for name in _OTHER_LICENSE_NAMES.split(",")
    ]
    for family, names in (LICENSE_NAMES | {UNKNOWN: other_names}).items():
        for name in names:
            for notice_format in (
                rng.sample(_NOTICE_FORMATS, 5)
                if family == UNKNOWN
                else 2 * _NOTICE_FORMATS
            ):
                yield notice_format.format(name + rng.choice(_VERSION_SUFFIXES)), family
    # Use unique placeholder names so the model learns to classify notices with no recognized name as UNKNOWN.
    for i, notice_format in enumerate(12 * _NOTICE_FORMATS):
        yield notice_format.format(
            f"Name{i}{rng.choice(['', ' License'])}{rng.choice(_VERSION_SUFFIXES)}"
        ), UNKNOWN
    for family, phrases in LICENSE_PHRASES.items():
        yield from ((f"{phrase}.", family) for phrase in 16 * phrases)


def _generate_hard_negatives(rng: random.Random) -> Iterator[str]:
    """Yield template words out of context, so the model learns to match phrases rather than single words."""
    phrases = [
        re.findall(r"\w+", template.lower())
        for templates in TEMPLATES.values()
        for template in templates
    ]
    vocabulary = sorted(
        {word for phrase in phrases if len(phrase) > 1 for word in phrase}
    )
    for word in vocabulary:
        yield word
        yield f"{rng.choice(_NEGATIVE_SENTENCES)} {word}"
        yield " and ".join([word, *rng.sample(vocabulary, 5)])


def generate_training_paragraphs(seed: int = 0) -> list[tuple[str, str]]:
    """Return (text, family) examples: license notices with and without surrounding text, plus negatives."""
    rng, examples = random.Random(seed), []
    for notice, family in _generate_notices(rng):
        copyright_line = f"Copyright (c) {rng.randrange(1990, 2026)} The Authors."
        prefix = rng.choice(
            [
                "",
                "",
                copyright_line,
                f"{copyright_line} All rights reserved.",
                rng.choice(_NEGATIVE_SENTENCES),
            ]
        )
        examples.append(
            (
                " ".join(
                    [prefix, notice, *rng.sample(_NEGATIVE_SENTENCES, rng.randrange(2))]
                ).strip(),
                family,
            )
        )
    negatives = [
        " ".join(rng.sample(_NEGATIVE_SENTENCES, 1 + i % 4)) for i in range(300)
    ]
    return examples + [
        (text, NONE) for text in [*negatives, *_generate_hard_negatives(rng)]
    ]
