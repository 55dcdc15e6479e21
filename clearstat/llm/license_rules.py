"""Licences of texts, from the sentences they consist of.

The ends of sentences and lines are marked in the lower-case text. Known licence sentences begin and
end at such marks, and between their words may stand anything but letters and digits. They are replaced by identifiers and all others drop out, which leaves a short sequence that
is matched against the sequences of whole licences and licence notices. All of it is column
expressions; the sentence and rule tables are parameters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .blocks import read_table

# Identifier of each known licence sentence. Three dots stand for one to twelve words.
SENTENCES = {
    "Released under the MIT License.": "mit-notice",
    "Licensed under the MIT License.": "mit-notice",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
    " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
    " subject to the following conditions:": "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit-notice-kept",
    "Apache License Version 2.0, January 2004": "apache-2-title",
    "Licensed under the Apache License, Version 2.0.": "apache-2-notice",
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache-2-header",
    "you may not use this file except in compliance with the License.": "apache-compliance",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution.": "bsd-binary",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this"
    " software without specific prior written permission.": "bsd-names",
    "Neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this"
    " software without specific prior written permission.": "bsd-names",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the"
    " above copyright notice and this permission notice appear in all copies.": "isc-grant",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the"
    " above copyright notice and this permission notice appear in all copies.": "isc-grant",
    "Mozilla Public License Version 2.0": "mpl-2-title",
    "Mozilla Public License, version 2.0": "mpl-2-title",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2-notice",
    "This is free and unencumbered software released into the public domain.": "unlicense-grant",
    "CC0 1.0 Universal": "cc0-title",
    "Licensed under CC0 1.0.": "cc0-notice",
    "To the extent possible under law, ... has waived all copyright and related or neighboring rights to ...": "cc0-notice",
    "All rights reserved.": "all-rights",
}

# GNU licences: name, version, and the date in the title of the whole text.
GNU = {
    "gpl-2": ("General Public License", "2", "June 1991"),
    "gpl-3": ("General Public License", "3", "29 June 2007"),
    "lgpl-2": ("Library General Public License", "2", "June 1991"),
    "lgpl-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "lgpl-3": ("Lesser General Public License", "3", "29 June 2007"),
    "agpl-3": ("Affero General Public License", "3", "19 November 2007"),
}
# Their notices say "This program is free software", or name it; what follows that is the same in all.
for _id, (_name, _version, _date) in GNU.items():
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name}"
    SENTENCES |= {
        f"GNU {_name} Version {_version}, {_date}": f"{_id}-title",
        f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.": f"{_id}-or-later",
        f"{_terms} as published by the Free Software Foundation, version {_version} of the License.": f"{_id}-notice",
        f"{_terms} as published by the Free Software Foundation, version {_version}.": f"{_id}-notice",
        f"{_terms} version {_version} as published by the Free Software Foundation.": f"{_id}-notice",
        f"{_terms}, version {_version}, as published by the Free Software Foundation.": f"{_id}-notice",
        f"This work is licensed under the GNU {_name}, version {_version}.": f"{_id}-notice",
        f"Licensed under the GNU {_name}, version {_version}.": f"{_id}-notice",
    }

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _kind, _name in CREATIVE_COMMONS.items():
    for _version, _area in ("4.0", "International"), ("3.0", "Unported"):
        _id = f"cc-{_kind.lower()}-{_version[0]}-notice"
        SENTENCES |= {
            f"Licensed under CC {_kind} {_version}.": _id,
            f"This work is licensed under CC {_kind} {_version}.": _id,
            f"This work is licensed under a Creative Commons {_name} {_version} {_area} License.": _id,
            f"This work is licensed under the Creative Commons {_name} {_version} {_area} License.": _id,
            f"Creative Commons {_name} {_version} {_area} Public License": _id,
        }

# Names by which short notices and SPDX tags call a licence, for each identifier.
CITED = {
    "mit-notice": ["MIT", "MIT License"],
    "apache-2-notice": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"],
    "apache-2-or-mit-notice": ["Apache License, Version 2.0 or MIT License", "Apache License, Version 2.0 or the MIT License", "Apache 2.0 or MIT",
                               "MIT or Apache 2.0", "MIT License or the Apache License, Version 2.0", "MIT License or Apache License, Version 2.0"],
    "bsd-2-notice": ["BSD 2-Clause", "BSD 2-Clause License", "2-Clause BSD License"],
    "bsd-3-notice": ["BSD 3-Clause", "BSD 3-Clause License", "3-Clause BSD License"],
    "isc-grant": ["ISC", "ISC License"],
    "mpl-2-notice": ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "unlicense-grant": ["Unlicense"],
    "cc0-notice": ["CC0 1.0"],
}
for _id, (_name, _version, _) in GNU.items():
    _short = f"{_id.split('-')[0].upper()} {_version if '.' in _version else _version + '.0'}"
    CITED[f"{_id}-notice"] = [_short, f"{_short} only", f"GNU {_name} v{_version}", f"GNU {_name} v{_version}.0", f"GNU {_name} version {_version}"]
    CITED[f"{_id}-or-later"] = [f"{_short} or later"]
for _kind in CREATIVE_COMMONS:
    for _version in "43":
        SENTENCES[f"SPDX-License-Identifier: CC {_kind} {_version}.0"] = f"cc-{_kind.lower()}-{_version}-notice"
for _id, _names in CITED.items():
    for _name in _names:
        for _sentence in (f"SPDX-License-Identifier: {_name}", f"Licensed under {_name}", f"Licensed under the {_name}", f"Released under the {_name}",
                          f"Distributed under the {_name}", f"This project is licensed under the {_name}", f"This project is licensed under the {_name} - see ...",
                          f"This software is released under the {_name}", f"This software is released under the {_name}, see ..."):
            SENTENCES.setdefault(_sentence, _id)

# Licences and the sentences that stand for them, in order. A rule is tried before those below it.
RULES = [
    # The reservation is part of the usual copyright lines of these two.
    ("BSD-3-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["all-rights", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice-kept"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0 OR MIT", ["apache-2-or-mit-notice"]),
    ("BSD-2-Clause", ["bsd-2-notice"]),
    ("BSD-3-Clause", ["bsd-3-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2-header", "apache-compliance"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("MPL-2.0", ["mpl-2-notice"]),
]
for _id, (_, _version, _) in GNU.items():
    _name = f"{_id.split('-')[0].upper()}-{_version if '.' in _version else _version + '.0'}"
    RULES += [
        # A whole licence ends with the notice as a pattern, which grants nothing by itself.
        (f"{_name}-only", [f"{_id}-title", f"{_id}-or-later"]),
        (f"{_name}-only", [f"{_id}-title"]),
        (f"{_name}-or-later", [f"{_id}-or-later"]),
        (f"{_name}-only", [f"{_id}-notice"]),
    ]
RULES += [(f"CC-{kind}-{version}.0", [f"cc-{kind.lower()}-{version}-notice"]) for kind in CREATIVE_COMMONS for version in (4, 3)]
RULES += [
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("Unlicense", ["unlicense-grant"]),
    ("all-rights-reserved", ["all-rights"]),
]

END = r"[.!?:;]\s|[\n\r]"
GAP = "[^a-z0-9]+"


def _words(sentence: str) -> list[str]:
    return [f"[a-z0-9]+(?:{GAP}[a-z0-9]+){{0,11}}?" if w == "..." else w for w in re.findall(r"\.\.\.|[a-z0-9]+", sentence.lower())]


def _pattern(sentences: list[list[str]]) -> str:
    """Any of the sentences, with any gaps between their words; common beginnings are tried once."""
    following: dict[str, list[list[str]]] = {}
    for first, *rest in filter(None, sentences):
        following.setdefault(first, []).append(rest)
    options = []
    for first, rests in following.items():
        more = f"{GAP}{_pattern(rests)}" if any(rests) else ""
        options.append(first + (f"(?:{more})?" if more and [] in rests else more))
    return options[0] if len(options) == 1 else f"(?:{'|'.join(options)})"


def sentence_ids(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences in a text, in order."""
    marked = F.concat(F.lit("|"), F.regexp_replace(F.lower(text), END, "|"), F.lit("|"))
    groups: dict[str, list[list[str]]] = {}
    for sentence, name in sentences.items():
        groups.setdefault(name, []).append(_words(sentence))
    found = F.regexp_extract_all(marked, F.lit(rf"\|[^a-z0-9|]*+({_pattern(sum(groups.values(), []))})(?=[^a-z0-9|]*+\|)"), F.lit(1))
    # Few texts have any, so only what was found is compared with one identifier's sentences after another.
    return F.transform(found, lambda s: F.coalesce(*(F.when(s.rlike(f"^{_pattern(group)}$"), F.lit(name)) for name, group in groups.items())))


def scan_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list = RULES) -> DataFrame:
    """``doc_id``, the known licence ``sentences`` of each row's text in order, and its ``licenses``.

    Sentences may be wrapped over lines, also as a comment, or share a line with others. A rule's sentences must follow
    each other with no other known one between them; what it has matched is not matched again by
    later rules, and licences are listed in the rules' order without repeats. Null and empty texts have none.
    Other columns are ignored, and repeated rows are scanned each.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit("")), sentences).alias("sentences"))
    table = F.array(*(F.struct(F.lit("|" + "||".join(ids) + "|").alias("ids"), F.lit(name).alias("name")) for name, ids in rules))
    start = F.struct(F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")).alias("left"), F.array().cast("array<string>").alias("names"))
    matched = F.aggregate(table, start, lambda state, rule: F.when(F.contains(state["left"], rule["ids"]), F.struct(
        F.replace(state["left"], rule["ids"], F.lit("/")).alias("left"), F.array_append(state["names"], rule["name"]).alias("names"))).otherwise(state),
        lambda state: F.array_distinct(state["names"]))
    return found.select("doc_id", "sentences", F.when(F.size("sentences") > 0, matched).otherwise(F.array().cast("array<string>")).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence sentences and licences of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
