"""Default licence templates, built from licence names, titles and grant clauses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a ``license`` (its SPDX identifier, where one exists) and the licence's ``category``."""

    license: str
    category: str
    text: str


# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Licensed under the",
    "Licensed under the terms of the",
    "License:",
)

# Maps each Creative Commons code to its category and the full name of its conditions.
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non_commercial", "Attribution-NonCommercial-NoDerivatives"),
}


def _format_cc_conditions(code: str, version: str) -> str:
    full_name = _CREATIVE_COMMONS[code][1]
    return (
        full_name.replace("NoDerivatives", "NoDerivs")
        if version == "3.0"
        else full_name
    )


# Maps each licence to its category, followed by the aliases used in notices.
_NAMES = {
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("copyleft", "Mozilla Public License, version 2.0"),
    "GPL": ("copyleft", "GNU General Public License"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3"),
    "CC0-1.0": ("public_domain", "CC0 1.0", "CC0"),
    "Unlicense": ("public_domain",),
    "All-Rights-Reserved": ("proprietary",),
    **{
        f"CC-{code}-{version}": (
            category,
            f"CC {code} {version}",
            *(
                f"Creative Commons {name} {version}"
                for name in sorted({conditions, _format_cc_conditions(code, version)})
            ),
        )
        for code, (category, conditions) in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

# Grant clauses and standard file headers of common licences.
_LICENSE_TEXTS = {
    "All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR
        USE, REPRODUCTION, AND DISTRIBUTION""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Licence headings. Each includes adjacent words, because the name alone would also match passing mentions.
_TITLES = {
    "MIT": "MIT License Copyright (c)",
    "ISC": "ISC License Copyright (c)",
    "BSD-2-Clause": "BSD 2-Clause License Copyright (c)",
    "BSD-3-Clause": "BSD 3-Clause License Copyright (c)",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "CC0-1.0": "CC0 1.0 Universal",
    **{
        f"CC-{code}-{version}": title.format(_format_cc_conditions(code, version))
        for code in _CREATIVE_COMMONS
        for version, title in (
            ("3.0", "Creative Commons Legal Code {} 3.0 Unported"),
            ("4.0", "Creative Commons {} 4.0 International Public License"),
        )
    },
}

_GNU_2_GRANT = """You may copy and distribute verbatim copies of the {} source code as you receive it, in any medium,
    provided that you conspicuously and appropriately publish on each copy an appropriate copyright notice and
    disclaimer of warranty; keep intact all the notices that refer to this License and to the absence of any
    warranty"""
_GNU_3_TERMS = """"This License" refers to version 3 of the GNU {} Public License. "Copyright" also means copyright-like
    laws that apply to other kinds of works, such as semiconductor masks. "The Program" refers to any copyrightable
    work licensed under this License."""
_CC_4_GRANT = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
    conditions of this Creative Commons {} 4.0 International Public License ("Public License"). To the extent this
    Public License may be interpreted as a contract, You are granted the Licensed Rights in consideration of Your
    acceptance of these terms and conditions, and the Licensor grants You such rights in consideration of benefits the
    Licensor receives from making the Licensed Material available under these terms and conditions."""


def _cc_3_grant(code: str) -> str:
    """Build the end of a CC 3.0 grant plus its first restrictions, since several licences share the grant itself."""
    credit = f"any credit as required by Section 4({'bcd'[('NC' in code) + ('SA' in code)]}), as requested."
    removal = "upon notice from any Licensor You must, to the extent practicable, remove from the"
    if "ND" in code:
        exclusion = ", but otherwise you have no rights to make Adaptations"
        adaptation = ""
        works = "Collections"
    else:
        exclusion = ""
        works = "any Adaptations or Collections"
        adaptation = f"If You create an Adaptation, {removal} Adaptation {credit}"
    if "NC" in code:
        condition = """You may not exercise any of the rights granted to You in Section 3 above in any manner that is
            primarily intended for or directed toward commercial advantage or private monetary compensation."""
    elif "SA" in code:
        condition = "You may Distribute or Publicly Perform an Adaptation only under the terms of: (i) this License"
    else:
        condition = (
            f"If You Distribute, or Publicly Perform the Work or {works}, You must"
        )
    return f"""The above rights may be exercised in all media and formats whether now known or hereafter devised. The
        above rights include the right to make such modifications as are technically necessary to exercise the rights
        in other media and formats{exclusion}. Subject to Section 8(f), all rights not expressly granted by Licensor are
        hereby reserved. 4. Restrictions. The license granted in Section 3 above is expressly made subject to and
        limited by the following restrictions: a. You may Distribute or Publicly Perform the Work only under the terms
        of this License. You must include a copy of, or the Uniform Resource Identifier (URI) for, this License with
        every copy of the Work You Distribute or Publicly Perform. You may not offer or impose any terms on the Work
        that restrict the terms of this License or the ability of the recipient of the Work to exercise the rights
        granted to that recipient under the terms of the License. You may not sublicense the Work. You must keep intact
        all notices that refer to this License and to the disclaimer of warranties with every copy of the Work You
        Distribute or Publicly Perform. When You Distribute or Publicly Perform the Work, You may not impose any
        effective technological measures on the Work that restrict the ability of a recipient of the Work from You to
        exercise the rights granted to that recipient under the terms of the License. This Section 4(a) applies to the
        Work as incorporated in a Collection, but this does not require the Collection apart from the Work itself to be
        made subject to the terms of this License. If You create a Collection, {removal} Collection {credit} {adaptation}
        b. {condition}"""


# Grant clauses not covered by _LICENSE_TEXTS. Related licences that share a grant use a distinguishing passage.
_GRANTS = {
    "Apache-2.0": """Subject to the terms and conditions of this License, each Contributor hereby grants to You a
        perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce,
        prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such
        Derivative Works in Source or Object form.""",
    "MPL-2.0": """Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: (a) under
        intellectual property rights (other than patent or trademark) Licensable by such Contributor to use, reproduce,
        make available, modify, display, perform, distribute, and otherwise exploit its Contributions, either on an
        unmodified basis, with Modifications, or as part of a Larger Work""",
    "GPL-2.0": _GNU_2_GRANT.format("Program's"),
    "LGPL-2.1": _GNU_2_GRANT.format("Library's complete"),
    "GPL-3.0": _GNU_3_TERMS.format("General"),
    "AGPL-3.0": _GNU_3_TERMS.format("Affero General"),
    "LGPL-3.0": """This version of the GNU Lesser General Public License incorporates the terms and conditions of
        version 3 of the GNU General Public License, supplemented by the additional permissions listed below.""",
    "Unlicense": """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "CC0-1.0": """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby
        overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's
        Copyright and Related Rights and associated claims and causes of action, whether now known or unknown""",
    **{f"CC-{code}-3.0": _cc_3_grant(code) for code in _CREATIVE_COMMONS},
    **{
        f"CC-{code}-4.0": _CC_4_GRANT.format(_format_cc_conditions(code, "4.0"))
        for code in _CREATIVE_COMMONS
    },
}

DEFAULT_TEMPLATES = (
    *(
        LicenseTemplate(name, _NAMES[name][0], text)
        for texts in (_LICENSE_TEXTS, _GRANTS, _TITLES)
        for name, text in texts.items()
    ),
    # "All rights reserved" matches without a prefix, which could consume the last word of a preceding notice.
    *(
        LicenseTemplate(name, _NAMES[name][0], f"License: {name}")
        for name in _NAMES
        if name != "All-Rights-Reserved"
    ),
    *(
        LicenseTemplate(name, category, f"{prefix} {alias}")
        for name, (category, *aliases) in _NAMES.items()
        for alias in aliases
        for prefix in _NOTICE_PREFIXES
    ),
)
