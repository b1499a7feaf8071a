"""License notice templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """An SPDX license identifier and a notice text that declares that license."""

    license: str
    text: str


def _gnu_templates(spdx_id: str, name: str, version: str) -> list[LicenseTemplate]:
    header = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by "
        f"the Free Software Foundation, either version {version} of the License"
    )
    return [
        LicenseTemplate(spdx_id, f"under the {name}, version {version}"),
        LicenseTemplate(spdx_id, header),
    ]


def _creative_commons_templates(terms: str, name: str) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{terms}-{version}", text)
        for version in ("3.0", "4.0")
        for text in (f"CC {terms} {version}", f"Creative Commons {name} {version}")
    ]


# Common one-line notices and excerpts from the standard license headers.
_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *_gnu_templates("GPL-2.0", "GNU General Public License", "2"),
    *_gnu_templates("GPL-3.0", "GNU General Public License", "3"),
    *_gnu_templates("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_templates("AGPL-3.0", "GNU Affero General Public License", "3"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Most source files declare their license with only an SPDX tag.
_SPDX_TAG_TEMPLATES = {
    name: LicenseTemplate(name, f"SPDX-License-Identifier: {name}")
    for name, _ in _TEXT_TEMPLATES
}

LICENSE_TEMPLATES = (
    *_TEXT_TEMPLATES,
    *_SPDX_TAG_TEMPLATES.values(),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
