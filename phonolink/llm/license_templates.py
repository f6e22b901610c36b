"""Default license notice templates for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Notice text for the license ``label``. A match may omit some words but must contain all ``key_phrases``."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# License names that match anywhere in a text, mapped to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The standard headers and opening sentences of widely used public licenses, and their usual one-line forms.
TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate("mit", "Released under the MIT License", ("mit license",)),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", ("identifier mit",)),
    LicenseTemplate(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License",
        ("apache license",),
    ),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", ("apache license",)
    ),
    LicenseTemplate(
        "apache", "SPDX-License-Identifier: Apache-2.0", ("identifier apache",)
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        ("gnu general public license",),
    ),
    LicenseTemplate(
        "gpl",
        "Licensed under the GNU General Public License",
        ("gnu general public license",),
    ),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", ("identifier gpl",)),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("lesser general public",),
    ),
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("affero general public",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD", ("identifier bsd",)),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee",),
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license",),
    ),
    LicenseTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("eclipse public license",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("cc0",)),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", ("cc by 4",)),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International",
        ("commons attribution 4",),
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA", ("cc by sa",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution sharealike",),
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC", ("cc by nc",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("attribution noncommercial",),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
)
