"""Sentences of well-known licences, by identifier, and the sequences of them that make a licence."""

from __future__ import annotations

_COMMONS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = ("2", "2.1", "3")
_NAMED = {"MIT": "MIT License", "Apache-2.0": "Apache License, Version 2.0", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License", "MPL-2.0": "Mozilla Public License, Version 2.0", "Unlicense": "Unlicense"}

#: Sentences of full texts and notices.
_SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-foundation": "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "gnu-free": "This program is free software",
    "gnu-terms-library": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation",
    "gnu-warranty": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "public-domain": "This is free and unencumbered software released into the public domain",
    "all-rights": "All rights reserved",
}

#: Licences by the identifiers that must follow one another, longer sequences first.
_SEQUENCES = [
    ("BSD-3-Clause", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"),
    ("BSD-2-Clause", "bsd-grant", "bsd-source", "bsd-binary"),
    ("MIT", "mit-grant", "mit-notice"),
    ("Apache-2.0", "apache-notice", "apache-use"),
    ("Apache-2.0", "apache-notice"),
    ("Apache-2.0", "apache-foundation", "apache-use"),
    ("Apache-2.0", "apache-foundation"),
    ("ISC", "isc-grant"),
    ("ISC", "isc-grant-and"),
    ("MPL-2.0", "mpl-notice"),
    ("Unlicense", "public-domain"),
    ("LGPL-2.0-or-later", "gnu-terms-library", "gnu-later-2"),
]


def known_sentences() -> dict[str, str]:
    """Identifier to sentence; short statements and licence tags are derived from the licences' names."""
    found = dict(_SENTENCES)
    for license_id, name in _NAMED.items():
        for number, opening in enumerate(("Released under the", "Licensed under the", "This project is licensed under the", "This work is licensed under the")):
            found[f"says-{license_id}-{number}"] = f"{opening} {name}"
    for version in _GNU_VERSIONS:
        found[f"gnu-later-{version}"] = f"either version {version} of the License, or (at your option) any later version"
        found[f"gnu-later-short-{version}"] = f"either version {version}, or (at your option) any later version"
        found[f"gnu-only-{version}"] = f"version {version} of the License"
    for short, name in _GNU.items():
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        found[f"gnu-terms-{short}"] = f"{terms} as published by the Free Software Foundation"
        for version in _GNU_VERSIONS:
            found[f"says-{short}-{version}"] = f"This work is licensed under the GNU {name} Public License, version {version}"
            found[f"gnu-{short}-{version}"] = f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
            found[f"gnu-only-{short}-{version}"] = f"{terms} version {version} as published by the Free Software Foundation"
    for short, name in _COMMONS.items():
        for version in ("3.0", "4.0"):
            found[f"says-CC-{short}-{version}"] = f"Licensed under CC {short} {version}"
            found[f"commons-{short}-{version}"] = f"This work is licensed under a Creative Commons {name} {version} International License"
    for license_id in dict.fromkeys(rule[0] for rule in license_rules()):
        found[f"tag-{license_id}"] = f"SPDX-License-Identifier {license_id}"
    return found


def license_rules() -> list[tuple[str, ...]]:
    """Licence and the identifiers that stand for it, in the order in which rules apply."""
    rules = list(_SEQUENCES)
    for short in _GNU:
        for version in _GNU_VERSIONS:
            full = f"{short}-{version if '.' in version else version + '.0'}"
            # Older notices have a semicolon before the version, so the terms and the version are sentences of their own.
            later = [(f"gnu-{short}-{version}",), (f"gnu-terms-{short}", f"gnu-later-{version}"), (f"gnu-terms-{short}", f"gnu-later-short-{version}")]
            only = [(f"gnu-only-{short}-{version}",), (f"gnu-terms-{short}", f"gnu-only-{version}")]
            for kind, bodies in (("or-later", later), ("only", only)):
                rules += [(f"{full}-{kind}", *start, *body) for body in bodies for start in (("gnu-free",), ())]
            rules.append((f"{full}-only", f"says-{short}-{version}"))
    for short in _COMMONS:
        for version in ("3.0", "4.0"):
            rules += [(f"CC-{short.upper()}-{version}", f"{kind}-{short}-{version}") for kind in ("says-CC", "commons")]
    rules += [(license_id, f"says-{license_id}-{number}") for license_id in _NAMED for number in range(4)]
    return rules + [(license_id, f"tag-{license_id}") for license_id in dict.fromkeys(rule[0] for rule in rules)]
