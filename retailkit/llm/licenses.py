"""Licences named or quoted in documents, recognised sentence by sentence.

Texts are cut into sentences and lines, which are compared in a normalised form (lower case, letters
and digits only) with known sentences of licence texts and notices. The identifiers of the sentences
found, in their order in the document, are then matched with the rules of each licence. Short notices
("This code is licensed under the MIT License - see the LICENSE file for details.") come in many
wordings; they are first reduced to "under" and the licence's name. Lines with an
SPDX-License-Identifier name their licences themselves. Everything runs as built-in column functions.

Recognised by wording: Apache-2.0, MIT, BSD with two, three and four clauses, 0BSD, ISC, MPL-2.0,
GPL-2.0 and 3.0, LGPL-2.0, 2.1 and 3.0, AGPL-3.0 (each -only or -or-later), Unlicense, CC0-1.0 and the
Creative Commons licences 3.0 and 4.0. An SPDX line may name any licence. "All rights reserved." grants
nothing and is no licence, and neither is a sentence that only speaks about one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Identifier and wording of known sentences from licence texts and notices.
SENTENCES = [
    ("apache-notice", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("apache-comply", "you may not use this file except in compliance with the License."),
    ("apache-copy", "You may obtain a copy of the License at"),
    ("mit-title", "MIT License"),
    ("mit-title", "The MIT License (MIT)"),
    (
        "mit-grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "mit-condition",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("gpl-free", "This program is free software:"),
    (
        "bsd-grant",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    # The name before "nor" is the holder's own; texts are cut there.
    (
        "bsd-endorse",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    (
        "bsd-endorse",
        "The name of the author may not be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ),
    ("bsd-advert", "All advertising materials mentioning features or use of this software must display the following acknowledgement:"),
    *(
        (
            "isc-grant",
            f"Permission to use, copy, modify, {word} distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies.",
        )
        for word in ("and", "and/or")
    ),
    ("0bsd-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    # Cut after "v."; only version 2.0 speaks of a Source Code Form.
    ("mpl2", "This Source Code Form is subject to the terms of the Mozilla Public License, v."),
    *(("mpl2", f"If a copy of the MPL was not distributed with this file, You can obtain one at {x}://mozilla.org/MPL/2.0/.") for x in ("http", "https")),
    ("mpl2", "Mozilla Public License Version 2.0"),
    ("cc0", "CC0 1.0 Universal"),
    ("cc0", "Creative Commons CC0 1.0 Universal"),
]

#: GNU licences: identifier, name and version.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

#: Dates under the titles of the full texts of GNU licences.
PUBLISHED = {
    "GPL-2.0": "June 1991",
    "GPL-3.0": "29 June 2007",
    "LGPL-2.0": "June 1991",
    "LGPL-2.1": "February 1999",
    "LGPL-3.0": "29 June 2007",
    "AGPL-3.0": "19 November 2007",
}

#: Names by which short notices call a licence, without "License" at the end.
NAMES = {
    "Apache-2.0": ["Apache 2", "Apache 2.0", "Apache-2.0 open source", "Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0", "Apache v2", "Apache v2.0"],
    "MIT": ["MIT", "MIT/X11", "MIT open source", "Expat"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "ISC": ["ISC"],
    "MPL-2.0": ["MPL 2.0", "MPL v2.0", *(f"Mozilla Public License{x}2.0" for x in (" ", " version ", " v. ", " v"))],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"],
}
for _id, _name, _version in GNU:
    _short = _id.split("-")[0]
    _called = [f"{gnu}{name}{x}{v}" for gnu in ("GNU ", "") for name in (_short, _name.removeprefix("GNU ")) for x in (" ", " v", "v", " version ") for v in {_version, _id.split("-")[1]}]
    NAMES[f"{_id}-only"] = [*_called, f"{_id}-only", f"{_short}-{_version}-only"]
    NAMES[f"{_id}-or-later"] = [f"{_id}-or-later", *(f"{x}{y}" for x in _called for y in (" or later", " or any later version", " or (at your option) any later version"))]
for _code, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        _full = f"Creative Commons {_name} {_version}"
        NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}", f"CC {_code} {_version} {_scope}", _full, f"{_full} {_scope}"]

SENTENCES += [(f"notice-{licence}", f"Licensed under {name}") for licence, names in NAMES.items() for name in names]

# The titles of full texts, which stand on lines of their own.
SENTENCES += [("apache-title", "Apache License"), ("apache-date", "Version 2.0, January 2004")]
SENTENCES += [(f"title-{_name.replace(' ', '-')}", _name) for _, _name, _ in GNU]
SENTENCES += [(f"date-{_id}", f"Version {_version}, {PUBLISHED[_id]}") for _id, _, _version in GNU]

_TERMS = "you can redistribute it and/or modify it under the terms of the"
_PUBLISHED = "as published by the Free Software Foundation"
for _id, _name, _version in GNU:
    SENTENCES += [(f"terms-{_id}-or-later", f"{_TERMS} {_name} {_PUBLISHED}, either version {_version}{x}, or (at your option) any later version.") for x in ("", " of the License")]
    SENTENCES += [(f"terms-{_id}-only", f"{_TERMS} {_name} {_PUBLISHED}, version {_version}{x}.") for x in ("", " of the License")]
    SENTENCES += [(f"terms-{_id}-only", f"{_TERMS} {_name}{x}{_version} {_PUBLISHED}.") for x in (" version ", ", version ")]

#: Licence and the sentence identifiers that name it, in order; other sentences may stand between them.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-title", "apache-date"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    # The longer BSD licences have all sentences of the shorter ones.
    ("BSD-4-Clause", ["bsd-grant", "bsd-advert", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant(?! (.* )?bsd-advert )", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant(?! (.* )?bsd-(advert|endorse) )"]),
    ("0BSD", ["0bsd-grant"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl2"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
    *((licence, [f"notice-{licence}"]) for licence in NAMES),
    *((f"{x}{end}", [f"terms-{x}{end}"]) for x, _, _ in GNU for end in ("-only", "-or-later")),
    # A full text ends in an example of a notice, which may name later versions as well.
    *((f"{x}-only", [f"title-{name.replace(' ', '-')}", f"date-{x}(?! (.* )?terms-{x}-or-later )"]) for x, name, _ in GNU),
]

#: One licence in an SPDX expression: with a digit in its name, or one of the common names without.
SPDX_ID = r"(?:(?=[A-Za-z.-]*[0-9])[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?|LicenseRef-[A-Za-z0-9.-]+|(?:MIT|ISC|Unlicense|Zlib|NCSA|PostgreSQL|OpenSSL|WTFPL|Ruby|Vim|curl|JSON|Libpng|FTL|IJG|TCL|HPND)\b)"
SPDX = rf"SPDX-License-Identifier:[ \t]*(\(*{SPDX_ID}(?:[ \t]+WITH[ \t]+[A-Za-z0-9.-]+)?\)*(?:[ \t]+(?:AND|OR)[ \t]+\(*{SPDX_ID}(?:[ \t]+WITH[ \t]+[A-Za-z0-9.-]+)?\)*)*)"


def normalised(text):
    """Letters and digits in lower case, with one space between words; "3+" reads as "3 or later"."""
    later = F.regexp_replace(F.lower(text), r"(?<=[0-9])\+", " or later")
    return F.trim(F.regexp_replace(later, r"[^\p{L}\p{N}]+", " "))


#: A short notice and the licence's name in it. Conditions and negations are no notices.
_SUBJECT = r"(?:(?!(?:is|are|if|whether|when|not|or|that|which|were|was)\b)[\p{L}\p{N}]+ )"
_VERB = r"(?:licen[sc]ed|released|distributed|available|published|provided|offered|covered|redistributed)"
NOTICE = (
    rf"^(?:licen[sc]es? |(?:(?:this|these|the|our|my|all|it|its|you)\b ?{_SUBJECT}{{0,6}}?(?:is|are|may be|can be) )?"
    rf"(?:(?:also|hereby|made|freely|free software|open source|open sourced|and) )*{_VERB} (?:under|by|according to) )"
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?(.+?)(?: licen[sc]e)?"
    r"(?: (?:see|which|a copy|copies|for details|for more|as found|copyright|c|and may|you may|read|found|in the licen[sc]e file)\b.*)?$"
)


def reduced(words):
    """Normalised words of a sentence; a short notice becomes "under" and the name of the licence."""
    return F.when(words.rlike(r" under | by |according to |^licen[sc]e|^[a-z]+ under "), F.regexp_replace(words, NOTICE, "under $1")).otherwise(words)


def _spdx_lines(documents: DataFrame) -> DataFrame:
    """doc_id, version, identifier ("spdx=" and the licence) and at, for each licence in an SPDX line."""
    lines = documents.filter(F.col("text").contains("SPDX-License-Identifier:")).select(
        "doc_id", F.xxhash64("text").alias("version"), "text", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(SPDX), F.lit(1)))).alias("line")
    )
    names = F.split(F.regexp_replace("line", r"\s+WITH\s+[A-Za-z0-9.-]+|[()]", ""), r"\s+(?:AND|OR)\s+")
    at = F.regexp_instr("text", F.concat(F.lit(r"SPDX-License-Identifier:[ \t]*\Q"), "line", F.lit(r"\E")))
    # Older names of the GNU licences: GPL-2.0 and GPL-2.0+.
    name = F.regexp_replace(F.regexp_replace("name", r"^([AL]?GPL-\d\.\d)$", "$1-only"), r"^([AL]?GPL-\d\.\d)\+$", "$1-or-later")
    return lines.select("doc_id", "version", at.alias("at"), F.explode(names).alias("name")).select("doc_id", "version", F.concat(F.lit("spdx="), name).alias("identifier"), "at")


def licences(documents: DataFrame, sentences: list[tuple[str, str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """doc_id, licence, n_sentences (known ones in the text) and first_at (character where the first begins).

    One row per document and licence; documents without a licence have none. documents: doc_id and
    text; other columns are ignored. Rows that repeat an id are judged each by its own text, and equal
    results are returned once. A sentence that is wrapped over several lines is recognised, too.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(sentences, "identifier string, wording string").select("identifier", reduced(normalised(F.col("wording"))).alias("words"))
    # Cut at sentence ends and at line ends: a notice may stand on its own line, or be wrapped.
    # GNU notices go on after "Foundation;" with the version.
    by_sentence = F.split("text", r"(?<=[.!?;:])(?<!Foundation;)\s+|\n\s*\n|\s+(?=nor\s+the\s+names\s+of\s)")
    by_line = F.split("text", r"\n")
    parts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text", F.explode(F.array_distinct(F.concat(by_sentence, by_line))).alias("part"))
    found = (
        parts.withColumn("words", normalised(F.col("part")))
        .withColumn("words", reduced(F.col("words")))
        .join(F.broadcast(known.distinct()), "words")  # the fixed list above
        .select("doc_id", "version", "identifier", F.instr("text", F.col("part")).alias("at"))
        .union(_spdx_lines(documents))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set(F.struct("at", "identifier"))).alias("found"))
    )
    order = F.concat(F.lit(" "), F.array_join("found.identifier", " "), F.lit(" "))
    named = [F.when(order.rlike(".* " + " (.* )?".join(ids) + " .*"), F.lit(name)) for name, ids in rules]
    own = F.transform(F.filter("found.identifier", lambda x: x.startswith("spdx=")), lambda x: F.substring(x, 6, 1000))
    return found.select(
        "doc_id",
        F.explode(F.array_distinct(F.concat(F.array_compact(F.array(*named)), own))).alias("licence"),
        F.size("found").alias("n_sentences"),
        F.col("found")[0]["at"].alias("first_at"),
    ).distinct()


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document names or quotes."""
    return licences(spark.read.parquet(f"{folder}/documents.parquet"))
