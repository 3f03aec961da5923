"""Detection rules for public licenses and common rights statements.

Patterns match whole words in normalised text (lowercased and joined by single spaces), so "Apache-2.0" becomes
`apache 2 0`. Every match of a pattern must contain one of its rule's keywords. Labels follow SPDX identifiers
where available.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int  # confidence in the label when the pattern matches, from 0 to 100
    keywords: str  # space-separated
    pattern: str


# Priority levels: verbatim license text, name and version, name only, and a weak hint.
WORDING, VERSIONED, NAMED, HINT = 100, 90, 70, 40

# Literal phrases that reports count even when a more specific rule suppresses them. They come first in RULES.
BASE_RULES = (
    Rule("cc-by", HINT, "cc", "cc by"),
    Rule("gpl", HINT, "general", "general public license"),
    Rule("reserved", HINT, "reserved", "all rights reserved"),
)

# Regex fragments for the text between a license name and its version number, and for the GNU "or later" clause.
_VERSION_PREFIX = "(?: license)? (?:version |ver |v ?)?"
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_BY_FSF = (
    "(?: a?l?gpl| gfdl)?(?: as published by the free software foundation)?(?: either)?"
)
_GPL = f"(?:gnu )?general public license{_BY_FSF}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public license{_BY_FSF}"
_AGPL = f"(?:gnu )?affero general public license{_BY_FSF}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

_GNU_RULES = (
    (
        "agpl-3.0-or-later",
        VERSIONED,
        "affero",
        f"{_AGPL}{_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        VERSIONED,
        "agpl agplv3",
        f"(?:agplv3|agpl{_VERSION_PREFIX}3)(?: 0)?{_OR_LATER}",
    ),
    ("agpl-3.0", VERSIONED, "affero", f"{_AGPL}{_VERSION_PREFIX}3(?: 0)?"),
    (
        "agpl-3.0",
        VERSIONED,
        "agpl agplv3 agpl3",
        f"(?:agplv?3|agpl{_VERSION_PREFIX}3)(?: 0)?",
    ),
    (
        "agpl-1.0",
        VERSIONED,
        "affero agpl",
        f"(?:{_AGPL}|agpl){_VERSION_PREFIX}1(?: 0)?",
    ),
    ("agpl", NAMED, "affero", "(?:gnu )?affero (?:general public license|gpl)"),
    ("agpl", HINT, "agpl", "(?:gnu )?agpl"),
    (
        "lgpl-3.0-or-later",
        VERSIONED,
        "general",
        f"{_LGPL}{_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        VERSIONED,
        "lgpl lgplv3",
        f"(?:lgplv3|lgpl{_VERSION_PREFIX}3)(?: 0)?{_OR_LATER}",
    ),
    ("lgpl-3.0", VERSIONED, "general", f"{_LGPL}{_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-3.0",
        VERSIONED,
        "lgpl lgplv3 lgpl3",
        f"(?:lgplv?3|lgpl{_VERSION_PREFIX}3)(?: 0)?",
    ),
    (
        "lgpl-2.1-or-later",
        VERSIONED,
        "general",
        f"{_LGPL}{_VERSION_PREFIX}2 1{_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        VERSIONED,
        "lgpl lgplv2",
        f"(?:lgplv2|lgpl{_VERSION_PREFIX}2) 1{_OR_LATER}",
    ),
    ("lgpl-2.1", VERSIONED, "general", f"{_LGPL}{_VERSION_PREFIX}2 1"),
    (
        "lgpl-2.1",
        VERSIONED,
        "lgpl lgplv2 lgpl2",
        f"(?:lgplv?2|lgpl{_VERSION_PREFIX}2) 1",
    ),
    (
        "lgpl-2.0-or-later",
        VERSIONED,
        "general lgpl",
        f"(?:{_LGPL}|lgpl){_VERSION_PREFIX}2(?: 0)?{_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        VERSIONED,
        "general lgpl lgplv2",
        f"(?:lgplv2|(?:{_LGPL}|lgpl){_VERSION_PREFIX}2)(?: 0)?",
    ),
    (
        "lgpl",
        NAMED,
        "general gpl",
        "(?:gnu )?(?:lesser|library) (?:general public license|gpl)",
    ),
    ("lgpl", HINT, "lgpl", "(?:gnu )?lgpl"),
    (
        "gpl-3.0-or-later",
        VERSIONED,
        "general",
        f"{_GPL}{_VERSION_PREFIX}3(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        VERSIONED,
        "gpl gplv3",
        f"(?:gplv3|gpl{_VERSION_PREFIX}3)(?: 0)?{_OR_LATER}",
    ),
    ("gpl-3.0", VERSIONED, "general", f"{_GPL}{_VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-3.0",
        VERSIONED,
        "gpl gplv3 gpl3",
        f"(?:gplv?3|gpl{_VERSION_PREFIX}3)(?: 0)?",
    ),
    ("gpl-3.0", VERSIONED, "gnu", "version 3 of the gnu general public license"),
    (
        "gpl-2.0-or-later",
        VERSIONED,
        "general",
        f"{_GPL}{_VERSION_PREFIX}2(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        VERSIONED,
        "gpl gplv2",
        f"(?:gplv2|gpl{_VERSION_PREFIX}2)(?: 0)?{_OR_LATER}",
    ),
    ("gpl-2.0", VERSIONED, "general", f"{_GPL}{_VERSION_PREFIX}2(?: 0)?"),
    (
        "gpl-2.0",
        VERSIONED,
        "gpl gplv2 gpl2",
        f"(?:gplv?2|gpl{_VERSION_PREFIX}2)(?: 0)?",
    ),
    ("gpl-2.0", VERSIONED, "gnu", "version 2 of the gnu general public license"),
    (
        "gpl-1.0-or-later",
        VERSIONED,
        "general gpl",
        f"(?:{_GPL}|gpl){_VERSION_PREFIX}1(?: 0)?{_OR_LATER}",
    ),
    ("gpl-1.0", VERSIONED, "general gpl", f"(?:{_GPL}|gpl){_VERSION_PREFIX}1(?: 0)?"),
    (
        "gpl",
        NAMED,
        "gnu",
        "gnu (?:general public license|public license|gpl|org (?:licenses|copyleft) gpl)",
    ),
    (
        "gfdl-1.3",
        VERSIONED,
        "gnu gfdl",
        f"(?:gnu free documentation|gfdl){_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        VERSIONED,
        "gnu gfdl",
        f"(?:gnu free documentation|gfdl){_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        VERSIONED,
        "gnu gfdl",
        f"(?:gnu free documentation|gfdl){_VERSION_PREFIX}1 1",
    ),
    ("gfdl", NAMED, "gnu gfdl", "gnu (?:free documentation license|fdl)|gfdl"),
    ("classpath-exception", NAMED, "classpath", "classpath exception"),
    ("gcc-exception", NAMED, "gcc", "gcc (?:runtime library )?exception"),
    (
        "autoconf-exception",
        NAMED,
        "autoconf",
        "autoconf (?:configure script )?exception",
    ),
    (
        "bison-exception",
        WORDING,
        "bison",
        "larger work that contains part or all of the bison parser skeleton",
    ),
    (
        "font-exception",
        WORDING,
        "font",
        "as a special exception if you create a document which uses this font",
    ),
    (
        "fsfap",
        WORDING,
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        WORDING,
        "unlimited",
        "gives unlimited permission to copy distribute and modify it",
    ),
    (
        "fsfullr",
        WORDING,
        "unlimited",
        "gives unlimited permission to copy and or distribute it",
    ),
)

_CREATIVE_COMMONS_RULES = (
    (
        "cc-by-nc-nd-4.0",
        VERSIONED,
        "nd",
        "(?:cc|creativecommons org licenses) by nc nd 4 0",
    ),
    (
        "cc-by-nc-nd-4.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_ND}{_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-nd-3.0",
        VERSIONED,
        "nd",
        "(?:cc|creativecommons org licenses) by nc nd 3 0",
    ),
    (
        "cc-by-nc-nd-3.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_ND}{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-nd",
        NAMED,
        "nd",
        "(?:cc|creative commons|creativecommons org licenses) by (?:nc nd|nd nc)",
    ),
    (
        "cc-by-nc-nd",
        NAMED,
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_ND}",
    ),
    (
        "cc-by-nc-sa-4.0",
        VERSIONED,
        "nc",
        "(?:cc|creativecommons org licenses) by nc sa 4 0",
    ),
    (
        "cc-by-nc-sa-4.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_SA}{_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-sa-3.0",
        VERSIONED,
        "nc",
        "(?:cc|creativecommons org licenses) by nc sa 3 0",
    ),
    (
        "cc-by-nc-sa-3.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_SA}{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-sa",
        NAMED,
        "nc",
        "(?:cc|creative commons|creativecommons org licenses) by nc sa",
    ),
    (
        "cc-by-nc-sa",
        NAMED,
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_SA}",
    ),
    ("cc-by-nc-4.0", VERSIONED, "nc", "(?:cc|creativecommons org licenses) by nc 4 0"),
    (
        "cc-by-nc-4.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_NC}{_VERSION_PREFIX}4 0",
    ),
    ("cc-by-nc-3.0", VERSIONED, "nc", "(?:cc|creativecommons org licenses) by nc 3 0"),
    (
        "cc-by-nc-3.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_NC}{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc",
        NAMED,
        "nc",
        "(?:cc|creative commons|creativecommons org licenses) by nc",
    ),
    ("cc-by-nc", NAMED, "attribution", f"{_CC} {_NC}"),
    (
        "cc-by-nd-4.0",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by nd 4 0",
    ),
    (
        "cc-by-nd-4.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_ND}{_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nd-3.0",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by nd 3 0",
    ),
    (
        "cc-by-nd-3.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_ND}{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nd",
        NAMED,
        "nd",
        "(?:cc|creative commons|creativecommons org licenses) by nd",
    ),
    ("cc-by-nd", NAMED, "attribution", f"{_CC} {_ND}"),
    (
        "cc-by-sa-4.0",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by sa 4 0",
    ),
    (
        "cc-by-sa-4.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_SA}{_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-sa-3.0",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by sa 3 0",
    ),
    (
        "cc-by-sa-3.0",
        VERSIONED,
        "attribution",
        f"(?:creative commons )?attribution {_SA}{_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-sa-2.5",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by sa 2 5",
    ),
    (
        "cc-by-sa-2.0",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by sa 2 0",
    ),
    (
        "cc-by-sa",
        NAMED,
        "cc commons creativecommons",
        "(?:cc|creative commons|creativecommons org licenses) by sa",
    ),
    ("cc-by-sa", NAMED, "attribution", f"(?:creative commons )?attribution {_SA}"),
    (
        "cc-by-sa",
        NAMED,
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", NAMED, "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        NAMED,
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-4.0",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by 4 0",
    ),
    (
        "cc-by-4.0",
        VERSIONED,
        "attribution",
        f"{_CC}{_VERSION_PREFIX}4 0|attribution 4 0 international",
    ),
    (
        "cc-by-3.0",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by 3 0",
    ),
    (
        "cc-by-3.0",
        VERSIONED,
        "attribution",
        f"{_CC}{_VERSION_PREFIX}3 0|attribution 3 0 unported",
    ),
    (
        "cc-by-2.5",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by 2 5",
    ),
    (
        "cc-by-2.0",
        VERSIONED,
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by 2 0",
    ),
    (
        "cc-by",
        NAMED,
        "commons creativecommons",
        f"{_CC}|(?:creative commons|creativecommons org licenses) by",
    ),
    (
        "cc0-1.0",
        WORDING,
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        VERSIONED,
        "cc0 publicdomain",
        "cc0 1 0|creativecommons org publicdomain zero 1 0",
    ),
    ("cc0-1.0", NAMED, "cc0 cc commons", "cc0|(?:cc|creative commons) zero"),
    (
        "cc-pdm-1.0",
        NAMED,
        "mark",
        "public domain mark|creativecommons org publicdomain mark",
    ),
    ("creative-commons", HINT, "commons", "creative commons"),
)

_PERMISSIVE_RULES = (
    (
        "apache-2.0",
        WORDING,
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        VERSIONED,
        "apache",
        f"apache(?: software| public)?{_VERSION_PREFIX}2 0",
    ),
    (
        "apache-2.0",
        VERSIONED,
        "apache",
        "apache org licenses license 2 0|apache (?:license )?v2|apache 2 license",
    ),
    ("apache-1.1", VERSIONED, "apache", f"apache(?: software)?{_VERSION_PREFIX}1 1"),
    ("apache-1.0", VERSIONED, "apache", f"apache(?: software)?{_VERSION_PREFIX}1 0"),
    ("apache", NAMED, "apache", "apache (?:software )?licensed?"),
    ("llvm-exception", NAMED, "llvm", "llvm exceptions?"),
    (
        "mit",
        WORDING,
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        VERSIONED,
        "mit",
        "(?:spdx license identifier|opensource org licenses?) mit(?! 0 )",
    ),
    (
        "mit",
        NAMED,
        "mit",
        "mit(?: style)? licensed?|(?:license|licensed under|released under) mit",
    ),
    ("mit", NAMED, "expat", "expat license"),
    ("mit-0", VERSIONED, "mit", "mit (?:0|no attribution)"),
    (
        "x11",
        WORDING,
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("x11", NAMED, "x11", "(?:mit )?x11 license"),
    (
        "bsd-4-clause",
        WORDING,
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-4-clause",
        VERSIONED,
        "bsd",
        "bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd license",
    ),
    ("bsd-3-clause-clear", VERSIONED, "bsd", "bsd 3 clause clear|clear bsd license"),
    (
        "bsd-3-clause",
        WORDING,
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    ("bsd-3-clause", VERSIONED, "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", VERSIONED, "bsd", "(?:new|modified|revised) bsd license"),
    (
        "bsd-2-clause-patent",
        VERSIONED,
        "bsd",
        "bsd (?:2 clause (?:plus )?|plus )patent",
    ),
    ("bsd-2-clause", VERSIONED, "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", VERSIONED, "bsd freebsd", "(?:simplified bsd|freebsd) license"),
    ("bsd-1-clause", VERSIONED, "bsd", "bsd (?:1|one) clause"),
    ("0bsd", VERSIONED, "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    (
        "bsd",
        NAMED,
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    ("bsd", NAMED, "bsd", "bsd(?: style| like)? licensed?"),
    (
        "isc",
        WORDING,
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("isc", NAMED, "isc", "isc licensed?|license (?:identifier )?isc"),
    (
        "zlib",
        WORDING,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", NAMED, "zlib", "zlib(?: libpng)? license|license (?:identifier )?zlib"),
    ("libpng", NAMED, "libpng png", "(?:libpng|png reference library) license"),
    (
        "bsl-1.0",
        WORDING,
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "bsl-1.0",
        VERSIONED,
        "boost bsl",
        f"boost software license(?:{_VERSION_PREFIX}1 0)?|bsl 1 0|boost org license 1 0",
    ),
    (
        "psf-2.0",
        NAMED,
        "python psf",
        "(?:python software foundation|psf) license|psf 2 0",
    ),
    (
        "php-3.01",
        VERSIONED,
        "php",
        "php(?: license)?(?: version)? 3 01|version 3 01 of the php license",
    ),
    ("php", NAMED, "php", "php license"),
    ("ruby", NAMED, "ruby", "ruby(?: s)? license|same terms as ruby(?: itself)?"),
    ("postgresql", NAMED, "postgresql", "postgresql license"),
    (
        "openssl",
        WORDING,
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("openssl", NAMED, "openssl ssleay", "(?:openssl|ssleay) license"),
    ("curl", NAMED, "curl", "curl license|license identifier curl"),
    (
        "ncsa",
        NAMED,
        "ncsa",
        "(?:university of illinois )?ncsa (?:open source )?license",
    ),
    ("icu", NAMED, "icu", "icu license"),
    (
        "unicode",
        NAMED,
        "unicode",
        "unicode (?:inc )?license(?: agreement| v3)?|unicode dfs 201[56]",
    ),
    (
        "w3c",
        NAMED,
        "w3c",
        "w3c (?:software (?:and document )?(?:notice and )?|document )?license",
    ),
    (
        "afl-3.0",
        VERSIONED,
        "academic afl",
        f"(?:academic free|afl){_VERSION_PREFIX}3 0",
    ),
    (
        "afl-2.1",
        VERSIONED,
        "academic afl",
        f"(?:academic free|afl){_VERSION_PREFIX}2 1",
    ),
    ("afl", NAMED, "academic", "academic free license"),
    (
        "ecl-2.0",
        VERSIONED,
        "educational ecl",
        f"(?:educational community|ecl){_VERSION_PREFIX}2 0",
    ),
    ("upl-1.0", NAMED, "permissive upl", "universal permissive license|upl 1 0"),
    ("blueoak-1.0.0", NAMED, "oak blueoak", "blue oak model license|blueoak 1 0 0"),
    ("zpl-2.1", VERSIONED, "zope zpl", f"(?:zope public|zpl){_VERSION_PREFIX}2 1"),
    ("zpl", NAMED, "zope", "zope public license"),
    (
        "mulanpsl-2.0",
        VERSIONED,
        "mulan mulanpsl",
        f"mulan (?:psl|permissive software){_VERSION_PREFIX}2|mulanpsl 2 0",
    ),
    (
        "hpnd",
        NAMED,
        "historical hpnd",
        "historical permission notice and disclaimer|hpnd",
    ),
    ("ftl", NAMED, "freetype", "freetype (?:project )?license"),
    ("ijg", WORDING, "jpeg", "based in part on the work of the independent jpeg group"),
    ("oldap", NAMED, "openldap", "openldap public license"),
    ("imagemagick", NAMED, "imagemagick", "imagemagick license"),
    ("tcl", NAMED, "tcl", "tcl(?: tk)? license"),
    ("vim", NAMED, "vim", "vim license"),
    ("ms-pl", NAMED, "microsoft ms", "microsoft public license|ms pl"),
    ("json", WORDING, "evil", "the software shall be used for good not evil"),
    (
        "beerware",
        WORDING,
        "beer",
        "you think this stuff is worth it you can buy me a beer",
    ),
    ("beerware", NAMED, "beer beerware", "beer ?ware license"),
    ("wtfpl", NAMED, "wtfpl", "wtfpl"),
)

_RECIPROCAL_RULES = (
    (
        "mpl-2.0",
        WORDING,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "mpl-2.0",
        VERSIONED,
        "mozilla mpl",
        f"(?:mozilla public|mpl){_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        VERSIONED,
        "mozilla mpl",
        f"(?:mozilla public|mpl){_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-1.0",
        VERSIONED,
        "mozilla mpl",
        f"(?:mozilla public|mpl){_VERSION_PREFIX}1 0",
    ),
    ("mpl", NAMED, "mozilla", "mozilla (?:public license|org mpl)"),
    ("npl", NAMED, "netscape", "netscape public license"),
    (
        "epl-2.0",
        VERSIONED,
        "eclipse epl",
        f"(?:eclipse public|epl){_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1.0",
        VERSIONED,
        "eclipse epl",
        f"(?:eclipse public|epl){_VERSION_PREFIX}1 0|eclipse org legal epl v10",
    ),
    ("epl", NAMED, "eclipse", "eclipse public license"),
    ("edl-1.0", NAMED, "eclipse", "eclipse distribution license"),
    (
        "cddl-1.1",
        VERSIONED,
        "development cddl",
        f"(?:common development and distribution|cddl){_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        VERSIONED,
        "development cddl",
        f"(?:common development and distribution|cddl){_VERSION_PREFIX}1 0",
    ),
    (
        "cddl",
        NAMED,
        "development cddl",
        "common development and distribution license|cddl",
    ),
    ("cpl-1.0", NAMED, "common cpl", "common public license|cpl 1 0"),
    (
        "cpal-1.0",
        NAMED,
        "attribution cpal",
        "common public attribution license|cpal 1 0",
    ),
    ("ipl-1.0", NAMED, "ibm", "ibm public license"),
    (
        "eupl-1.2",
        VERSIONED,
        "european eupl",
        f"(?:european union public|eupl){_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        VERSIONED,
        "european eupl",
        f"(?:european union public|eupl){_VERSION_PREFIX}1 1",
    ),
    ("eupl", NAMED, "european eupl", "european union public license|eupl"),
    (
        "osl-3.0",
        VERSIONED,
        "software osl",
        f"(?:open software|osl){_VERSION_PREFIX}3 0",
    ),
    ("osl", NAMED, "software", "open software license"),
    ("artistic-2.0", VERSIONED, "artistic", f"artistic{_VERSION_PREFIX}2 0"),
    ("artistic-1.0", VERSIONED, "artistic", f"artistic{_VERSION_PREFIX}1 0"),
    (
        "artistic",
        NAMED,
        "artistic",
        "(?:perl |clarified )artistic license|under the artistic license",
    ),
    (
        "perl",
        WORDING,
        "perl",
        "under the same terms as (?:perl itself|the perl 5 programming language)",
    ),
    ("cecill-2.1", VERSIONED, "cecill", f"cecill{_VERSION_PREFIX}2 1"),
    ("cecill-b", VERSIONED, "cecill", "cecill b"),
    ("cecill-c", VERSIONED, "cecill", "cecill c"),
    ("cecill", NAMED, "cecill", "cecill"),
    ("ms-rl", NAMED, "microsoft ms", "microsoft reciprocal license|ms rl"),
    ("apsl", NAMED, "apple apsl", "apple public source license|apsl [12] [0-2]"),
    ("qpl-1.0", NAMED, "q qpl", "q public license|qpl 1 0"),
    ("spl-1.0", NAMED, "sun", "sun public license"),
    ("rpl", NAMED, "reciprocal", "reciprocal public license"),
    ("sleepycat", NAMED, "sleepycat", "sleepycat (?:public )?license"),
    ("lppl", NAMED, "latex lppl", "latex project public license|lppl"),
    ("nasa-1.3", NAMED, "nasa", "nasa open source agreement"),
    ("cern-ohl", NAMED, "cern", "cern (?:open hardware license|ohl)"),
)

_CONTENT_AND_DATA_RULES = (
    (
        "ofl-1.1",
        VERSIONED,
        "font ofl",
        f"(?:(?:sil )?open font|ofl){_VERSION_PREFIX}1 1",
    ),
    ("ofl", NAMED, "font", "(?:sil )?open font license"),
    ("ubuntu-font-1.0", NAMED, "ubuntu", "ubuntu font license"),
    (
        "odbl-1.0",
        NAMED,
        "database odbl",
        "(?:open data commons )?open database license|odbl",
    ),
    (
        "odc-by-1.0",
        NAMED,
        "commons odc",
        "open data commons attribution license|odc by",
    ),
    (
        "pddl-1.0",
        NAMED,
        "dedication pddl",
        "public domain dedication and license|odc pddl|pddl 1 0",
    ),
    (
        "cdla-permissive",
        NAMED,
        "permissive",
        "(?:community data license agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        NAMED,
        "sharing",
        "(?:community data license agreement|cdla) sharing",
    ),
    (
        "ogl-uk-3.0",
        VERSIONED,
        "government ogl",
        f"(?:open government|ogl uk|ogl){_VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada-2.0", VERSIONED, "canada", "(?:open government license|ogl) canada"),
    ("ogl", NAMED, "government", "open government license"),
    ("etalab", NAMED, "ouverte etalab", "license ouverte|etalab (?:open license|2 0)"),
    ("dl-de", NAMED, "datenlizenz dl", "datenlizenz deutschland|dl de (?:by|zero) 2 0"),
    (
        "nlod",
        NAMED,
        "norwegian nlod",
        "norwegian license for open government data|nlod",
    ),
    ("lal", NAMED, "art", "free art license|license art libre"),
    ("opl", NAMED, "publication content", "open (?:publication|content) license"),
    ("open-game", NAMED, "game", "open game license"),
    ("gutenberg", NAMED, "gutenberg", "project gutenberg(?: tm)? license"),
    (
        "openrail",
        NAMED,
        "openrail rail responsible",
        "open ?rail(?: m)?|responsible ai license",
    ),
    (
        "unlicense",
        WORDING,
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "unlicense",
        NAMED,
        "unlicense unlicence",
        "(?:the|identifier) unlicense|unlicense org",
    ),
    ("blessing", WORDING, "blessing", "in place of a legal notice here is a blessing"),
    (
        "public-domain",
        NAMED,
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        NAMED,
        "government",
        "is a work of the (?:united states|u s|us) (?:federal )?government",
    ),
    ("public-domain", HINT, "domain", "(?:is|are) in the public domain"),
    (
        "public-domain",
        HINT,
        "copyright rights",
        "no known copyright restrictions|no rights reserved",
    ),
    (
        "public-domain",
        HINT,
        "gemeinfrei domaine dominio",
        "gemeinfrei|dans le domaine public|de dominio público",
    ),
)

_RESTRICTED_RULES = (
    ("busl-1.1", NAMED, "business busl", "business source license|busl 1 1"),
    ("sspl-1.0", NAMED, "server sspl", "server side public license|sspl"),
    ("elastic-2.0", VERSIONED, "elastic elv2", f"elastic{_VERSION_PREFIX}2 0|elv2"),
    ("fsl", NAMED, "functional", "functional source license"),
    ("commons-clause", NAMED, "commons", "commons clause"),
    ("polyform-noncommercial", NAMED, "polyform", f"polyform {_NC}"),
    ("polyform-small-business", NAMED, "polyform", "polyform small business"),
    ("polyform-shield", NAMED, "polyform", "polyform shield"),
    ("prosperity", NAMED, "prosperity", "prosperity public license"),
    ("hippocratic", NAMED, "hippocratic", "hippocratic license"),
    ("eula", NAMED, "agreement eula", "end user license agreement|eula"),
    (
        "proprietary",
        NAMED,
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        NAMED,
        "proprietary",
        "unpublished proprietary (?:source code|work|information)",
    ),
    (
        "proprietary",
        NAMED,
        "prohibited",
        r"unauthori[sz]ed (?:copying|use|reproduction)(?: \w+){0,8} prohibited",
    ),
    ("proprietary", NAMED, "reproduced", r"no part of this \w+ may be reproduced"),
    (
        "no-redistribution",
        NAMED,
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-redistribution",
        HINT,
        "redistribute redistribution",
        "do not redistribute|not for redistribution",
    ),
    (
        "non-commercial",
        HINT,
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        HINT,
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    (
        "research-only",
        HINT,
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    (
        "no-text-mining",
        NAMED,
        "mining",
        "including (?:those|rights) for text and data mining",
    ),
    (
        "by-permission",
        HINT,
        "permission",
        "(?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission",
    ),
    ("some-rights-reserved", HINT, "reserved", "some rights reserved"),
    ("reserved", HINT, "reserved", "all rights are reserved"),
    ("reserved", HINT, "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", HINT, "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "reserved",
        HINT,
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", HINT, "direitos", "todos os direitos reservados"),
    ("reserved", HINT, "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", HINT, "voorbehouden", "alle rechten voorbehouden"),
    ("copyright", HINT, "copyright ©", r"(?:copyright(?: c| ©)?|©) (?:19|20)\d\d"),
)

# All rules except BASE_RULES accept both the "license" and "licence" spellings.
RULES = BASE_RULES + tuple(
    Rule(label, priority, keywords, pattern.replace("licens", "licen[sc]"))
    for family in (
        _GNU_RULES,
        _CREATIVE_COMMONS_RULES,
        _PERMISSIVE_RULES,
        _RECIPROCAL_RULES,
        _CONTENT_AND_DATA_RULES,
        _RESTRICTED_RULES,
    )
    for label, priority, keywords, pattern in family
)
