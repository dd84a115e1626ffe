"""Signatures of licenses: names, abbreviations, ids, addresses and sentences of the license texts.

Each is a label, a keyword and a regular expression over lower-case words with
single spaces ("BSD-3-Clause" is "bsd 3 clause"). The keyword is a word that
every match holds; the rarer it is, the fewer texts are searched. ``#`` stands
for an optional "version" or "v".
"""

from __future__ import annotations

_FSF = "as published by the free software foundation (?:either )?version"

#: Names that mean a license wherever they stand.
NAMES = (
    ("mit", "expat", "expat licen[sc]e"),
    ("mit-0", "mit", "mit no attribution"),
    ("x11", "x11", "x11 licen[sc]e"),
    ("apache", "apache", "apache (?:software |public )?licen[sc]e"),
    ("apache-1", "apache", "apache (?:software )?licen[sc]e #1 0"),
    ("apache-1.1", "apache", "apache (?:software )?licen[sc]e #1 1"),
    ("apache-2", "apache", "apache (?:software |public )?licen[sc]e #2(?: 0)?"),
    ("gpl", "general", "(?:gnu )?general public licen[sc]e"),
    ("gpl-1", "general", "(?:gnu )?general public licen[sc]e #1(?: 0)?"),
    ("gpl-2", "general", "(?:gnu )?general public licen[sc]e #2(?: 0)?"),
    ("gpl-3", "general", "(?:gnu )?general public licen[sc]e #3(?: 0)?"),
    ("gpl-2", "general", f"(?:gnu )?general public licen[sc]e {_FSF} 2"),
    ("gpl-3", "general", f"(?:gnu )?general public licen[sc]e {_FSF} 3"),
    ("lgpl", "lesser", "(?:gnu )?lesser (?:general )?public licen[sc]e"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser (?:general )?public licen[sc]e #2 1"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser (?:general )?public licen[sc]e #3(?: 0)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public licen[sc]e {_FSF} 2 1"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser general public licen[sc]e {_FSF} 3"),
    ("lgpl", "library", "(?:gnu )?library general public licen[sc]e"),
    ("lgpl-2", "library", "(?:gnu )?library general public licen[sc]e #2(?: 0)?"),
    ("lgpl-2", "library", f"(?:gnu )?library general public licen[sc]e {_FSF} 2"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e"),
    ("agpl-1", "affero", "affero general public licen[sc]e #1(?: 0)?"),
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[sc]e #3(?: 0)?"),
    ("agpl-3", "affero", f"(?:gnu )?affero general public licen[sc]e {_FSF} 3"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[sc]e(?: #1 [123])?"),
    ("bsd-2-clause", "simplified", "simplified bsd licen[sc]e"),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e"),
    ("bsd-4-clause", "original", "original bsd licen[sc]e"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("mpl-1", "mozilla", "mozilla public licen[sc]e #1 0"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e #1 1"),
    ("mpl-2", "mozilla", "mozilla public licen[sc]e #2(?: 0)?"),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("epl-1", "eclipse", "eclipse public licen[sc]e #1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public licen[sc]e #2(?: 0)?"),
    ("edl-1", "eclipse", "eclipse distribution licen[sc]e(?: #1(?: 0)?)?"),
    ("boost-1", "boost", "boost software licen[sc]e(?: #1(?: 0)?)?"),
    ("artistic", "artistic", "artistic licen[sc]e"),
    ("artistic-1", "artistic", "artistic licen[sc]e #1(?: 0)?"),
    ("artistic-2", "artistic", "artistic licen[sc]e #2(?: 0)?"),
    ("cddl", "common", "common development and distribution licen[sc]e"),
    ("cddl-1", "common", "common development and distribution licen[sc]e #1(?: 0)?"),
    ("cddl-1.1", "common", "common development and distribution licen[sc]e #1 1"),
    ("cpl-1", "common", "common public licen[sc]e(?: #1(?: 0)?)?"),
    ("cpal-1", "attribution", "common public attribution licen[sc]e(?: #1(?: 0)?)?"),
    ("eupl", "union", "european union public licen[sc]e"),
    ("eupl-1.1", "union", "european union public licen[sc]e #1 1"),
    ("eupl-1.2", "union", "european union public licen[sc]e #1 2"),
    ("ofl-1.1", "font", "(?:sil )?open font licen[sc]e(?: #1 1)?"),
    ("python-2", "python", "python software foundation licen[sc]e(?: #2(?: 0)?)?"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("osl-3", "open", "open software licen[sc]e #3(?: 0)?"),
    ("afl-3", "academic", "academic free licen[sc]e(?: #3(?: 0)?)?"),
    ("ecl-2", "educational", "educational community licen[sc]e(?: #2(?: 0)?)?"),
    ("upl-1", "permissive", "universal permissive licen[sc]e(?: #1(?: 0)?)?"),
    ("ncsa", "ncsa", "university of illinois ncsa open source licen[sc]e"),
    ("lppl", "latex", "latex project public licen[sc]e(?: #1 [0123]c?)?"),
    ("mulan-psl-2", "mulan", "mulan (?:permissive software licen[sc]e|psl) #2(?: 0)?"),
    ("cecill", "cecill", "cecill(?: [abc])?(?: free software)? licen[sc]e(?: agreement)?"),
    ("ipl-1", "ibm", "ibm public licen[sc]e(?: #1(?: 0)?)?"),
    ("apsl-2", "apple", "apple public source licen[sc]e(?: #2(?: 0)?)?"),
    ("npl-1.1", "netscape", "netscape public licen[sc]e(?: #1 [01])?"),
    ("qpl-1", "q", "q public licen[sc]e(?: #1(?: 0)?)?"),
    ("zpl-2", "zope", "zope public licen[sc]e(?: #2 [01])?"),
    ("sspl-1", "side", "server side public licen[sc]e(?: #1)?"),
    ("busl-1.1", "business", "business source licen[sc]e(?: #1 1)?"),
    ("elastic-2", "elastic", "elastic licen[sc]e(?: #2(?: 0)?)?"),
    ("commons-clause", "clause", "commons clause licen[sc]e condition(?: #1 0)?"),
    ("polyform-nc-1", "polyform", "polyform noncommercial licen[sc]e(?: #?1(?: 0){0,2})?"),
    ("ogl-3", "government", "open government licen[sc]e(?: #3(?: 0)?)?"),
    ("odbl-1", "database", "open (?:data commons open )?database licen[sc]e(?: #1(?: 0)?)?"),
    ("odc-by-1", "commons", "open data commons attribution licen[sc]e(?: #1(?: 0)?)?"),
    ("pddl-1", "dedication", "public domain dedication and licen[sc]e(?: #1(?: 0)?)?"),
    ("cdla-permissive-2", "cdla", "cdla permissive #2(?: 0)?"),
    ("cdla-permissive-1", "cdla", "cdla permissive #1(?: 0)?"),
    ("cdla-sharing-1", "cdla", "cdla sharing #1(?: 0)?"),
    ("wtfpl", "fuck", "do what the fuck you want to public licen[sc]e"),
    ("cc0-1", "zero", "creative commons zero(?: #1 0)?(?: universal)?"),
    ("cc-by", "creative", "creative commons attribution(?: [1234] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1234] [05])?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?"),
    ("cc-by-sa", "sharealike", "attribution sharealike [1234] [05]"),
    ("cc-by-nc", "noncommercial", "attribution noncommercial [1234] [05]"),
    ("cc-by-nd", "noderivatives", "attribution noderivatives [1234] [05]"),
    ("cc-by-nc-sa", "noncommercial", "attribution noncommercial sharealike [1234] [05]"),
    ("cc-by-nc-nd", "noncommercial", "attribution noncommercial noderivatives [1234] [05]"),
)

#: Abbreviations and ids that hardly mean anything else.
ABBREVIATIONS = (
    ("apache-1.1", "apache", "apache 1 1"),
    ("apache-2", "apache", "apache #2 0"),
    ("apache-2", "asl", "asl #2 0"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl-1", "gpl", "(?:gnu )?gpl #1(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl #2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl #3(?: 0)?"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2(?: 0)?"),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3(?: 0)?"),
    ("gpl-2", "gpl2", "(?:gnu )?gpl2"),
    ("gpl-3", "gpl3", "(?:gnu )?gpl3"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2", "lgpl", "(?:gnu )?lgpl #2(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl #2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl #3(?: 0)?"),
    ("lgpl-2", "lgplv2", "(?:gnu )?lgplv2"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("lgpl-3", "lgplv3", "(?:gnu )?lgplv3"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("agpl-1", "agpl", "agpl #1(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl #3(?: 0)?"),
    ("agpl-3", "agplv3", "(?:gnu )?agplv3"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl(?: #1 [123])?"),
    ("0bsd", "0bsd", "0bsd"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd"),
    ("bsd-4-clause", "bsd", "bsd 4 clause"),
    ("bsd-4-clause", "bsd", "(?:4|four) clause bsd"),
    ("mpl-1.1", "mpl", "mpl #1 1"),
    ("mpl-2", "mpl", "mpl #2 0"),
    ("mpl-2", "mplv2", "mplv2(?: 0)?"),
    ("epl-1", "epl", "epl #1 0"),
    ("epl-2", "epl", "epl #2 0"),
    ("boost-1", "bsl", "bsl #1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("busl-1.1", "bsl", "bsl #1 1"),
    ("cddl", "cddl", "cddl"),
    ("cddl-1", "cddl", "cddl #1(?: 0)?"),
    ("cddl-1.1", "cddl", "cddl #1 1"),
    ("eupl", "eupl", "eupl"),
    ("eupl-1.1", "eupl", "eupl #1 1"),
    ("eupl-1.2", "eupl", "eupl #1 2"),
    ("ofl-1.1", "ofl", "ofl #1 1"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("sspl-1", "sspl", "sspl(?: #1(?: 0)?)?"),
    ("lppl", "lppl", "lppl(?: #1 [0123]c?)?"),
    ("cecill", "cecill", "cecill(?: [abc]| [12] [01])?"),
    ("osl-3", "osl", "osl #3 0"),
    ("afl-3", "afl", "afl #3 0"),
    ("upl-1", "upl", "upl 1 0"),
    ("ecl-2", "ecl", "ecl 2 0"),
    ("python-2", "psf", "psf 2 0"),
    ("mulan-psl-2", "mulanpsl", "mulanpsl #2(?: 0)?"),
    ("odbl-1", "odbl", "odbl(?: #1 0)?"),
    ("odc-by-1", "odc", "odc by(?: #1 0)?"),
    ("pddl-1", "pddl", "pddl(?: #1 0)?"),
    ("cc0-1", "cc0", "cc0(?: #1 0)?"),
    ("cc-by", "cc", "cc by(?: [1234] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1234] [05])?"),
)

#: Names that mean other things too, and a license only where the text says so.
WORDS = (
    ("mit", "mit", "mit(?: x11| expat)?"),
    ("mit-0", "mit", "mit 0"),
    ("apache-2", "apache", "apache #2"),
    ("apache-2", "apache2", "apache2"),
    ("bsd", "bsd", "bsd(?: style| type)?"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("libpng", "libpng", "libpng(?: 2 0)?"),
    ("mpl", "mpl", "mpl"),
    ("epl", "epl", "epl"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "psf", "psf"),
    ("ncsa", "ncsa", "(?:uiuc )?ncsa"),
    ("openssl", "openssl", "openssl"),
    ("curl", "curl", "curl"),
    ("php-3", "php", "php(?: #3 0?1?)?"),
    ("ruby", "ruby", "ruby"),
    ("vim", "vim", "vim"),
    ("json", "json", "json"),
    ("beerware", "beerware", "beerware"),
    ("beerware", "beer", "beer ware"),
    ("ms-pl", "ms", "ms pl"),
    ("ms-rl", "ms", "ms rl"),
    ("hpnd", "hpnd", "hpnd"),
    ("ofl-1.1", "ofl", "(?:sil )?ofl"),
    ("freetype", "freetype", "freetype(?: project)?"),
    ("sleepycat", "sleepycat", "sleepycat"),
    ("w3c", "w3c", "w3c(?: software(?: notice and)?)?"),
)

#: Addresses of license texts.
ADDRESSES = (
    ("mit", "opensource", "opensource org licenses? mit"),
    ("apache-2", "opensource", "opensource org licenses? apache 2 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl 3 0"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl(?: 1 [123])?"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-1.1", "mozilla", "mozilla org mpl (?:mpl )?1 1"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("odbl-1", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1", "opendatacommons", "opendatacommons org licenses pddl"),
    ("cc0-1", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1234] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa [1234] [05]"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd [1234] [05]"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc [1234] [05]"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa [1234] [05]"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd [1234] [05]"),
)

_FREE = "permission is hereby granted free of charge"
_PERSON = f"{_FREE} to any person obtaining a copy of"
_FORMS = "redistribution and use in source and binary forms"
_ENDORSE = "endorse or promote products derived from this software"

#: Sentences of license texts and usual notices. Of two that begin alike the longer match counts.
SENTENCES = (
    ("mit", "granted", f"{_FREE}(?: to any person obtaining a copy of this software)?"),
    ("ncsa", "obtaining", f"{_PERSON} this software and associated documentation files the software to deal with the software"),
    ("boost-1", "obtaining", f"{_FREE} to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "obtaining", f"{_PERSON} the font software"),
    ("unicode", "obtaining", f"{_PERSON} (?:the )?(?:unicode )?data files"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("isc", "fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("hpnd", "fee", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", "fee", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", _FORMS),
    ("bsd-2-clause", "redistribution", f"{_FORMS} (?:[^ ]+ ){{0,90}}?provided with the distribution this software is provided"),
    ("bsd-3-clause", "redistribution", f"{_FORMS} (?:[^ ]+ ){{0,150}}?{_ENDORSE}"),
    ("bsd-4-clause", "redistribution", f"{_FORMS} (?:[^ ]+ ){{0,90}}?all advertising materials (?:[^ ]+ ){{0,90}}?{_ENDORSE} without"),
    ("apache-1.1", "redistribution", f"{_FORMS} (?:[^ ]+ ){{0,250}}?nor may apache appear in their name"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("libpng", "misrepresented", "the origin of this source code must not be misrepresented"),
    ("zlib", "liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("apache-2", "apache", "apache license version 2 0 january 2004"),
    ("gpl-2", "freedom", "designed to take away your freedom to share and change it by contrast the gnu general public license is intended"),
    ("lgpl-2.1", "freedom", "designed to take away your freedom to share and change it by contrast the gnu general public licenses are intended"),
    ("gpl-3", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "copyleft", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "you just do what the fuck you want to"),
    ("cc0-1", "waived", "has waived all copyright and related or neighboring rights"),
    ("artistic-1", "semblance", "the copyright holder maintains some semblance of artistic control"),
    ("artistic-2", "establishes", "this license establishes the terms under which a given free software package may be copied"),
    ("perl-5", "perl", "under the same terms as perl(?: itself)?"),
    ("python-2", "psf", "this license agreement is between the python software foundation psf"),
    ("python-2", "python", "spdx license identifier python 2 0(?: 1)?"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("php-3", "php", "this product includes php software freely available from"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("ijg", "jpeg", "this software is based in part on the work of the independent jpeg group"),
    ("elastic-2", "hosted", "you may not provide the software to third parties as a hosted or managed service"),
    ("mit", "mit", "(?<=(?:0|clause|only|later|isc|zlib) or )mit"),
    ("mit", "mit", "licen[sc]e mit(?! (?:de[mnr]|eine[mnr]?|ausnahmen?) )"),
    ("isc", "isc", "licen[sc]e isc"),
)
