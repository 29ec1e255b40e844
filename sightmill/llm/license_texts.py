"""Licence notice phrases used to train the classifier and to confirm its predictions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's common ``names``, SPDX ``identifiers`` and boilerplate ``notices``."""

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()

    def statements(self, formats: tuple[str, ...]) -> list[str]:
        formatted_notices = (fmt.format(name) for name in self.names for fmt in formats)
        return [
            *formatted_notices,
            *(f"SPDX-License-Identifier: {spdx_id}" for spdx_id in self.identifiers),
            *self.notices,
        ]


# Format strings for licence notices. Templates use only the shortest, so the licence name dominates the match.
TEMPLATE_NOTICE_FORMATS = ("under the {}", "under {}", "License: {}")
NOTICE_FORMATS = (
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This project is available under {}.",
    "Except where otherwise noted, content on this site is published under a {}.",
    "Use of this source code is governed by the {}, which can be found in the LICENSE file.",
)

_GNU_NOTICE = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License"


def _make_creative_commons_family(code: str, terms: str) -> LicenseFamily:
    names = (
        f"CC {code}",
        f"CC {code} 4.0",
        f"CC {code} 3.0",
        f"Creative Commons {terms} License",
    )
    return LicenseFamily(
        (*names, f"Creative Commons {terms} 4.0 International License"),
        (f"CC-{code}-4.0",),
    )


# Names, identifiers and notices follow the spelling used by their publishers and the SPDX licence list.
FAMILIES: Mapping[str, LicenseFamily] = {
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
        ("AGPL-3.0-only", "AGPL-3.0-or-later"),
        (_GNU_NOTICE.format("Affero "),),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache License, Version 2.0", "Apache 2.0 license"),
        ("Apache-2.0",),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); '
            "you may not use this file except in compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-style license",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
        ),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met:",
        ),
    ),
    "CC-BY": _make_creative_commons_family("BY", "Attribution"),
    "CC-BY-NC": _make_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND": _make_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA": _make_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND": _make_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _make_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License version 2",
            "GNU GPL",
            "GPLv2",
            "GPLv3",
        ),
        ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"),
        (_GNU_NOTICE.format(""),),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPLv3",
        ),
        ("LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"),
        (_GNU_NOTICE.format("Lesser "),),
    ),
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License 2.0", "MPL 2.0"),
        ("MPL-1.1", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        notices=(
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Todos los derechos reservados.",
            "Tous droits réservés.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This work is dedicated to the public domain.",
            "This is free and unencumbered software released into the public domain.",
        ),
    ),
}

# Synthetic negative examples that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = (
    "You need a license to fly, and all pilots are licensed by the state.",
    "The hotel is licensed, and a table is reserved for the general public.",
    "All human rights are universal, and these rights are protected under the law.",
    "Version 2.0 of the software was released under a new name, and version 3 is available.",
    "She studied at MIT and then worked on the Apache web server.",
    "Die Lizenz wird mit der Post verschickt, und alle Rechte sind bekannt.",
    "Mozilla makes a browser that runs on GNU and BSD systems.",
    "The creative work of the House of Commons is published on this site.",
    "This file is distributed by mail, free of charge and with a copy in CC.",
    "Permission to use the source is subject to terms and conditions.",
)
