"""Reference notice texts used to detect public licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseNotice:
    """A reference notice text and its license label.

    :param decisive: a phrase in the text that distinguishes this license from similar ones. It must match contiguously.
    :param verbatim: whether to require a word-for-word match and report each occurrence separately.
    """

    label: str
    text: str
    decisive: str = ""
    verbatim: bool = False


def _gnu_grant(name: str, version: str) -> str:
    return (
        f"you can redistribute it and/or modify it under the terms of the {name} Public License as published by the "
        f"Free Software Foundation, either version {version} of the License, or (at your option) any later version"
    )


def _gnu_notices(
    label: str, name: str, version: str
) -> tuple[LicenseNotice, LicenseNotice]:
    required_phrase = f"{name} Public License as published by the Free Software Foundation, either version {version}"
    title_notice = LicenseNotice(
        label, f"{name} Public License, version {version}", verbatim=True
    )
    return title_notice, LicenseNotice(
        label, _gnu_grant(name, version), required_phrase
    )


# Minimal phrases that identify three common licenses.
BASE_PHRASES = (
    LicenseNotice("mit", "under the MIT license", verbatim=True),
    LicenseNotice("apache-2", "Apache License, Version 2", verbatim=True),
    LicenseNotice("cc-by-nc", "CC BY-NC", verbatim=True),
)

# Maps each label to the SPDX identifier used in source files, without variant suffixes.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "cc0": "CC0-1.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

# Titles, tags and standard grant clauses, as published in each license.
STANDARD_NOTICES = (
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    LicenseNotice(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseNotice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla",
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    *_gnu_notices("gpl-2", "GNU General", "2"),
    *_gnu_notices("gpl-3", "GNU General", "3"),
    *_gnu_notices("lgpl-2.1", "GNU Lesser General", "2.1"),
    *_gnu_notices("lgpl-3", "GNU Lesser General", "3"),
    *_gnu_notices("agpl-3", "GNU Affero General", "3"),
    LicenseNotice("cc-by", "Creative Commons Attribution 4.0", verbatim=True),
    LicenseNotice("cc-by", "CC BY 4.0", verbatim=True),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike", verbatim=True),
    LicenseNotice("cc-by-sa", "CC BY-SA", verbatim=True),
    LicenseNotice(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", verbatim=True
    ),
    LicenseNotice("cc0", "CC0 1.0 Universal", verbatim=True),
    LicenseNotice("all-rights-reserved", "All rights reserved", verbatim=True),
    *(
        LicenseNotice(label, f"SPDX-License-Identifier: {spdx_id}", verbatim=True)
        for label, spdx_id in _SPDX_IDENTIFIERS.items()
    ),
)
