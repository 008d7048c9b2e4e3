"""Default templates for the license scanner: common license names and their standard notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text to search for and the `label` for matching documents. A `min_similarity` below 1 allows fuzzy matches."""

    label: str
    text: str
    min_similarity: float = 1.0


# Phrases that match wherever their words appear consecutively.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Names that documents use to refer to a license.
NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("apache", "License-Identifier: Apache"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd", "License-Identifier: BSD"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by", "creativecommons.org/licenses/by"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("gpl", "License-Identifier: GPL"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mit", "License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("odbl", "Open Database License"),
)

# The opening paragraphs of each license's standard notice.
_NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "reserved": """No part of this publication may be reproduced, distributed, or transmitted in any form or by any
        means without the prior written permission of the publisher.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
}
NOTICES = tuple(
    LicenseTemplate(label, text, min_similarity=0.7) for label, text in _NOTICES.items()
)

TEMPLATES = (*BASE_PHRASES, *NAMES, *NOTICES)
