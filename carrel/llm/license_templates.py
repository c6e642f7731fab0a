"""Text templates for detecting common licenses."""

from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. Matching ignores case and punctuation."""

    license: str
    category: str
    text: str


_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met"
)

# GNU licenses as (short name, full name, {notice version: SPDX version}).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", {"2": "2.0", "3": "3.0"}),
    ("LGPL", "GNU Lesser General Public License", {"2.1": "2.1", "3": "3.0"}),
    ("AGPL", "GNU Affero General Public License", {"3": "3.0"}),
)

# Creative Commons licenses as (short name, full name, category), followed by their versions.
_CC_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
_CC_VERSIONS = ("2.0", "3.0", "4.0")
# Alternative spellings of the license terms found in notices.
_CC_SPELLINGS = {
    "NonCommercial": ("Non-Commercial",),
    "NoDerivatives": ("NoDerivs", "No Derivatives"),
    "ShareAlike": ("Share Alike",),
}


def _gnu_notice_variants(short_name: str, name: str, version: str) -> tuple[str, ...]:
    return (
        f"{name}, version {version}",
        f"{name} v{version}",
        f"GNU {short_name} v{version}",
        f"under the {short_name}v{version}",
        f"you can redistribute it and/or modify it under the terms of the {name} as published by"
        f" the Free Software Foundation, either version {version} of the License, or (at your"
        " option) any later version",
    )


def _cc_notice_variants(short_name: str, name: str, version: str) -> tuple[str, ...]:
    spellings = product(
        *((term, *_CC_SPELLINGS.get(term, ())) for term in name.split("-"))
    )
    names = (f"Creative Commons {'-'.join(terms)} {version}" for terms in spellings)
    return (
        f"CC {short_name} {version}",
        f"creativecommons.org/licenses/{short_name}/{version}",
        *names,
    )


# Common one-line notices and license text excerpts, keyed by (SPDX identifier, category).
_SPDX_LICENSES = {
    ("MIT", "permissive"): (
        "under the MIT License",
        "terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "permissive"): (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    **{
        (f"BSD-{n}-Clause", "permissive"): (
            f"BSD {n}-Clause License",
            f"{n}-Clause BSD License",
        )
        for n in (2, 3)
    },
    ("ISC", "permissive"): (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    ("CC0-1.0", "public domain"): (
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    ("Unlicense", "public domain"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("MPL-2.0", "copyleft"): (
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    **{
        (f"{short_name}-{spdx_version}", "copyleft"): _gnu_notice_variants(
            short_name, name, version
        )
        for short_name, name, versions in _GNU_LICENSES
        for version, spdx_version in versions.items()
    },
    **{
        (f"CC-{short_name}-{version}", category): _cc_notice_variants(
            short_name, name, version
        )
        for short_name, name, category in _CC_LICENSES
        for version in _CC_VERSIONS
    },
}

# Notices that don't identify a specific license.
_GENERIC_LICENSES = {
    ("BSD", "permissive"): ("under the BSD License", _BSD_GRANT),
    ("LGPL", "copyleft"): ("GNU Lesser General Public License",),
    ("AGPL", "copyleft"): ("GNU Affero General Public License",),
    ("All-Rights-Reserved", "restricted"): ("All rights reserved",),
}

COMMON_LICENSES = (
    *(
        LicenseTemplate(name, category, text)
        for (name, category), texts in (_SPDX_LICENSES | _GENERIC_LICENSES).items()
        for text in texts
    ),
    *(
        LicenseTemplate(name, category, f"SPDX-License-Identifier: {name}")
        for name, category in _SPDX_LICENSES
    ),
)
