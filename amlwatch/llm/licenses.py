"""Licence recognition by sentences and ordered sentence rules.

Texts are cut into sentences, which are normalised to lower-case words.  Known
licence sentences become identifiers, and the sequence of a document's
identifiers is matched against rules that list a licence's sentences in order.
Everything runs on Spark's own expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.llm.tables import read

#: Identifier and wording of known licence sentences.
SENTENCES = [
    ("mit-release", "Released under the MIT License"),
    ("mit-release", "Licensed under the MIT License"),
    ("mit-release", "This project is licensed under the MIT License"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("apache-2-notice", "Licensed under the Apache License, Version 2.0"),
    ("apache-2-header", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("apache-2-comply", "you may not use this file except in compliance with the License"),
    ("gpl-3-notice", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3-notice", "Licensed under the GNU General Public License v3.0"),
    ("cc-by-nc-4-notice", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-4-notice", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-4-notice", "Licensed under CC BY 4.0"),
    ("cc-by-4-notice", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd-endorse", "Neither the name of the holder may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache-2-title", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("mpl-2-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v"),
    ("mpl-2-notice", "Licensed under the Mozilla Public License 2.0"),
    ("mpl-2-title", "Mozilla Public License Version 2.0"),
    ("cc0-notice", "Licensed under CC0 1.0"),
    ("cc0-notice", "This work is licensed under CC0 1.0 Universal"),
    ("cc0-notice", "CC0 1.0 Universal"),
    ("cc-by-sa-4-notice", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa-4-notice", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-2-title", "GNU General Public License Version 2, June 1991"),
    ("gpl-3-title", "GNU General Public License Version 3, 29 June 2007"),
    ("lgpl-2.1-title", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("lgpl-3-title", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("agpl-3-title", "GNU Affero General Public License Version 3, 19 November 2007"),
]
#: The GNU notices differ in the licence's name and version, and have a comma or a semicolon before the version.
GNU = {"gpl": ("General", ["2", "3"]), "lgpl": ("Lesser General", ["2.1", "3"]), "agpl": ("Affero General", ["3"])}
GNU_TERMS = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
GNU_VERSIONS = ["either version {} of the License, or (at your option) any later version", "version {} of the License"]
SENTENCES += [(f"{key}-terms", GNU_TERMS.format(name)) for key, (name, _) in GNU.items()]
SENTENCES += [(f"gnu-version-{v}", wording.format(v)) for v in ("2", "2.1", "3") for wording in GNU_VERSIONS]
SENTENCES += [
    (f"{key}-{v}-terms", f"{GNU_TERMS.format(name)}, {wording.format(v)}") for key, (name, versions) in GNU.items() for v in versions for wording in GNU_VERSIONS
]
#: Licence and the sentence identifiers that must follow each other in this order.
RULES = [
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-comply"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
]
for _key, (_, _versions) in GNU.items():
    for _v in _versions:
        _name = f"{_key.upper()}-{_v if '.' in _v else _v + '.0'}"
        RULES += [(_name, [f"{_key}-{_v}-title"]), (_name, [f"{_key}-{_v}-terms"]), (_name, [f"{_key}-terms", f"gnu-version-{_v}"])]
#: The clause against endorsement names the holder, whose name may end a sentence ("Inc.").
ENDORSE = "^(?:neither|nor) the names? of .+ may be used to endorse"
#: Every known sentence holds one of these.
ANCHORS = "(?i)licen[sc]e|permission|redistribution|copyright|cc0"
#: A sentence ends at punctuation before a blank, or at a line without letters or digits.
SENTENCE_END = r"[.;:!?]+(?=\s|$)|\n(?:[^\p{L}\p{N}\n]*\n)+"


def normalised(text: Column | str) -> Column:
    """Lower-case words and numbers, with single blanks between."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentence_ids) for each row; both lists are empty where nothing is known.

    Sentences are sought in whole texts and, for notices on a line of their
    own, in single lines.  licenses is sorted, sentence_ids is in text order.
    Where several rules match at one place, the longest wins.  Null texts have none.  Rows with the same id are scanned separately.
    """
    known = docs.sparkSession.createDataFrame(SENTENCES, "id string, wording string").select("id", normalised("wording").alias("sentence"))
    wordings = known.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("sentence", "id"))).alias("_known"))
    lookup = lambda s: F.element_at(F.col("_known"), F.regexp_replace(normalised(s), ENDORSE, "neither the name of the holder may be used to endorse"))
    likely = F.filter(F.split("text", SENTENCE_END), lambda s: s.rlike(ANCHORS))
    in_lines = lambda s: F.when(s.contains("\n"), F.transform(F.split(s, "\n"), lookup)).otherwise(F.array().cast("array<string>"))
    found = F.flatten(F.transform(likely, lambda s: F.when(lookup(s).isNotNull(), F.array(lookup(s))).otherwise(in_lines(s))))
    sentence_ids = F.coalesce(F.array_compact(found), F.array().cast("array<string>"))
    scanned = docs.select("doc_id", "text").join(F.broadcast(wordings)).select("doc_id", sentence_ids.alias("sentence_ids"))
    names = {"".join(f"<{i}>" for i in ids): name for name, ids in RULES}
    longest_first = "|".join(re.escape(ids) for ids in sorted(names, key=lambda ids: -ids.count("<")))
    sequence = F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">"))
    name_of = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    matched = F.transform(F.regexp_extract_all(sequence, F.lit(f"({longest_first})"), F.lit(1)), lambda ids: F.element_at(name_of, ids))
    return scanned.select("doc_id", F.array_sort(F.array_distinct(matched)).alias("licenses"), "sentence_ids")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(read(spark, tables_dir, "documents"))
