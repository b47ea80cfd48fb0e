"""Default notice templates for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One variant of a license notice, labelled with the license's SPDX identifier if it has one.

    Square brackets mark key phrases that distinguish similar licenses. A match must contain each one contiguously.
    """

    license: str
    text: str


# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the [MIT License]"],
    "ISC": ["the [ISC License]"],
    "Apache-2.0": ["the [Apache] License, Version [2.0]", "the [Apache 2.0] License"],
    "BSD-2-Clause": ["the [BSD 2-Clause] License"],
    "BSD-3-Clause": ["the [BSD 3-Clause] License"],
    "MPL-2.0": ["the [Mozilla Public] License, version [2.0]"],
    "GPL-2.0": ["the [GNU General] Public License, version [2]"],
    "GPL-3.0": ["the [GNU General] Public License, version [3]"],
    "LGPL-2.1": ["the GNU [Lesser General] Public License, version [2.1]"],
    "LGPL-3.0": ["the GNU [Lesser General] Public License, version [3]"],
    "AGPL-3.0": ["the GNU [Affero General] Public License, version [3]"],
    "CC0-1.0": ["[CC0] 1.0"],
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSE_NAMES = {
    f"CC-{terms}-{version}": [
        f"[CC {terms} {version}]",
        f"a Creative Commons [{'-'.join(map(_CC_TERMS.get, terms.split('-')))} {version}] License",
    ]
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}

# Standard license headers and opening paragraphs.
_GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the [GNU {1}] "
    "Public License as published by the Free Software Foundation, either [version {2}] of the License, or (at your "
    "option) any later version."
)
_PASSAGE_TEMPLATES = [
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "Apache-2.0",
        'Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. [2.0].",
    ),
    Template("GPL-2.0", _GNU_HEADER.format("program", "General", 2)),
    Template("GPL-3.0", _GNU_HEADER.format("program", "General", 3)),
    Template("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General", 2.1)),
    Template("LGPL-3.0", _GNU_HEADER.format("library", "Lesser General", 3)),
    Template("AGPL-3.0", _GNU_HEADER.format("program", "Affero General", 3)),
    Template(
        "Unlicense",
        "This is free and [unencumbered] software released into the public domain.",
    ),
    Template("All-Rights-Reserved", "[All rights reserved]."),
]

DEFAULT_TEMPLATES = (
    *_PASSAGE_TEMPLATES,
    *(
        Template(license_id, f"{prefix} {name}.")
        for license_id, names in (_LICENSE_NAMES | _CC_LICENSE_NAMES).items()
        for name in names
        for prefix in (
            "Licensed under",
            "Released under",
            "This work is licensed under",
            "Under the terms of",
        )
    ),
    *(
        Template(name, f"[SPDX-License-Identifier: {name}]")
        for name in (*_LICENSE_NAMES, *_CC_LICENSE_NAMES, "Unlicense")
    ),
)
