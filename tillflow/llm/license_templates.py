"""Default notice templates for the license scan, using each license's official wording.

Square brackets mark key phrases, which must appear word for word in the text.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice with at least one [key phrase] and the minimum coverage (0 to 1) needed to match."""

    label: str
    text: str
    least_coverage: float = 0.6


# Standalone phrases that match regardless of the surrounding text.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "[cc by]"),
    LicenseTemplate("gpl", "[general public license]"),
    LicenseTemplate("reserved", "[all rights reserved]"),
)

_AS_PUBLISHED = "as published by the Free Software Foundation, either"

NOTICES = (
    LicenseTemplate("mit", "Released under the [MIT License]", 0.3),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    LicenseTemplate(
        "apache-2.0", "Licensed under the [Apache License], Version [2.0]", 0.4
    ),
    LicenseTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License, version 2]", 0.4
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License, version 3]", 0.4
    ),
    LicenseTemplate(
        "gpl-2.0", f"the [GNU General Public License] {_AS_PUBLISHED} [version 2]"
    ),
    LicenseTemplate(
        "gpl-3.0", f"the [GNU General Public License] {_AS_PUBLISHED} [version 3]"
    ),
    LicenseTemplate("lgpl", "the GNU [Lesser General Public License]"),
    LicenseTemplate("agpl", "the GNU [Affero General Public License]"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]", 0.4
    ),
    LicenseTemplate("epl", "under the terms of the [Eclipse Public License]", 0.3),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0", "[CC0 1.0] Universal"),
    LicenseTemplate("cc-by-4.0", "Licensed under [CC BY 4.0]", 0.3),
    LicenseTemplate("cc-by-4.0", "[Creative Commons Attribution 4.0] International"),
    LicenseTemplate("cc-by-sa", "Licensed under [CC BY-SA]", 0.3),
    LicenseTemplate("cc-by-sa", "Creative Commons [Attribution-ShareAlike]", 0.3),
    LicenseTemplate("cc-by-nc", "Licensed under [CC BY-NC]", 0.3),
    LicenseTemplate("cc-by-nc", "Creative Commons [Attribution-NonCommercial]", 0.3),
    LicenseTemplate("cc-by-nd", "Licensed under [CC BY-ND]", 0.3),
    LicenseTemplate("cc-by-nd", "Creative Commons [Attribution-NoDerivatives]", 0.3),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    LicenseTemplate("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    LicenseTemplate("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
)

DEFAULT_TEMPLATES = (*BASE_PHRASES, *NOTICES)
