"""What licences are called, by their SPDX identifier."""


def _versions(short: str, long: str, version: str) -> list[str]:
    """Usual ways to write a versioned licence of the GNU family."""
    major = version.removesuffix(".0")
    return [f"{name}{join}{v}" for name in (short, f"GNU {short}", long, f"GNU {long}", f"{long} ({short})", f"GNU {long} ({short})")
            for v in {version, major} for join in (" ", " v", " version ", "v")] + [
        f"{short}-{version}-only", f"{short}-{version}-or-later", f"{short}{major}"]


def _commons(kind: str, words: str, version: str) -> list[str]:
    """Usual ways to write a Creative Commons licence."""
    scope = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
    return [f"{start} {name} {version}{end}" for start in ("CC", "Creative Commons") for name in (kind, words)
            for end in ("", f" {scope}", " License", f" {scope} License")]


NAMES: dict[str, list[str]] = {
    "MIT": ["MIT License", "MIT Licence", "Expat License", "MIT/X11 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2",
                   "Apache License 2", "Apache Software License 2.0", "Apache Software License, Version 2.0", "Apache v2"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License",
                     'BSD 2-Clause "Simplified" License', "two-clause BSD license"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License",
                     "Revised BSD License", 'BSD 3-Clause "New" or "Revised" License', "three-clause BSD license"],
    "ISC": ["ISC License", "ISC Licence"],
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0", "Boost Software License"],
    "Unlicense": ["The Unlicense", "Unlicense License"],
    "WTFPL": ["Do What The F*ck You Want To Public License"],
    "PostgreSQL": ["PostgreSQL License"],
    "Python-2.0": ["Python Software Foundation License", "PSF License", "Python License 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License, Version 1.1", "SIL Open Font License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPLv2"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0", "CDDL 1.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "European Union Public License 1.2", "EUPL 1.2", "EUPL v1.2"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0",
                "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    **{f"{short}-{v}": _versions(short, long, v) for short, long, versions in (
        ("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "Affero General Public License", ("3.0",))) for v in versions},
    **{f"CC-{kind}-{v}": _commons(kind, words, v) for kind, words in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")) for v in ("2.0", "2.5", "3.0", "4.0")},
}
