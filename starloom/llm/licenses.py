"""Licences named or quoted in documents, recognised sentence by sentence.

Every known licence sentence has an identifier.  A document's sentences are
normalised and searched for known ones; what remains is a short sequence of
identifiers, which the ordered rules of the licences are matched against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How notices name the public licences, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2", "GPL version 2", "GPLv2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3", "GPL version 3", "GPLv3", "GPL-3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "LGPL-3.0", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "AGPL-3.0", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero v1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "Unlicense": ("Unlicense",),
}
#: The GNU licences whose standard file header differs in name and version only.
_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
        "AGPL-3.0": ("Affero ", "3")}
#: Wordings of known licence sentences and notices, by identifier.
SENTENCES = {
    **{f"{license} notice": tuple(f"under {the}{name}" for name in names for the in ("the ", "")) for license, names in NAMES.items()},
    **{f"{license} terms": (f"under the terms of the GNU {kind}General Public License as published by the Free Software "
                            f"Foundation, either version {version} of the License",) for license, (kind, version) in _GNU.items()},
    "apache-compliance": ("you may not use this file except in compliance with the License",),
    "apache-as-is": ("Unless required by applicable law or agreed to in writing, software distributed under the License "
                     "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",),
    "grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
              "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
              "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",),
    "keep-notice": ("The above copyright notice and this permission notice shall be included in all copies or substantial "
                    "portions of the Software",),
    "isc-grant": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "mpl-terms": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "bsd-grant": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met",),
    "bsd-source": ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                   "following disclaimer",),
    "bsd-endorse": ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                    "promote products derived from this software without specific prior written permission",),
    "zlib-altered": ("Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
                     "original software",),
    "cc0-waiver": ("has waived all copyright and related or neighboring rights",),
    "unlicense-release": ("This is free and unencumbered software released into the public domain",),
}
#: Which sentences, in this order and possibly with others between, show which licence.
RULES = (
    *((license, (f"{license} notice",)) for license in NAMES), *((license, (f"{license} terms",)) for license in _GNU),
    ("MIT", ("grant", "keep-notice")), ("Apache-2.0", ("apache-compliance", "apache-as-is")), ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-terms",)), ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source")), ("Zlib", ("zlib-altered",)), ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense-release",)),
)
#: A sentence ends at these marks, but not inside "v. 2.0", and at empty lines.
_ENDS = r"[.!?][^\sA-Za-z0-9]*\s++(?![0-9])|\n\s*\n"
#: What programming languages put before the lines of a comment.
_COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+|//+|#+|;+|--+|%+|<!--|REM\b|dnl\b)[ \t]*"
#: Every known sentence holds one of these words.
_HINT = r"(?i)licen[sc]e|permi|redistribut|copyright|source versions|public domain|under (the )?(cc|creative commons|[al]?gpl|mpl)"
_SPDX = r"SPDX-License-Identifier:[ \t]*([^\r\n]*)"


def normalise(sentence: Column) -> Column:
    """Letters and digits in lower case, with one space between words and around them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(F.lower(sentence), "\n", " "), F.lit(" ")), "[^a-z0-9]+", " ")


def _known_sentences(sentence: Column) -> Column:
    """Identifiers of the known sentences in one sentence, in the order of the text."""
    known = F.array(*[F.struct(F.lit(name).alias("name"), normalise(F.lit(wording)).alias("wording"))
                      for name, wordings in SENTENCES.items() for wording in wordings])
    places = F.transform(known, lambda k: F.struct(F.position(k["wording"], sentence).alias("at"), k["name"].alias("name")))
    return F.transform(F.sort_array(F.filter(places, lambda p: p["at"] > 0)), lambda p: p["name"])


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, sentence_ids, licenses).

    ``sentence_ids`` are the known licence sentences in the order of the text,
    wherever a sentence holds one, comment marks before lines left out.
    ``licenses`` are the distinct licences, by SPDX identifier, whose rule they
    fit, in the order of RULES, then those that a line ``SPDX-License-Identifier``
    names beside them; of two BSD rules only the more specific one counts.
    Null and empty texts have neither.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    plain = F.regexp_replace(text, _COMMENT_MARKS, "")
    names = F.array_distinct(F.flatten(F.transform(
        F.filter(F.split(plain, _ENDS), lambda s: s.rlike(_HINT)), lambda s: F.get(F.transform(
            F.array(normalise(s)), _known_sentences), F.lit(0)))))
    none = F.array().cast("array<string>")
    spdx = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), lambda line: F.split(line, "[^A-Za-z0-9.+-]+")))
    spdx = F.transform(spdx, lambda name: F.regexp_replace(name, r"(-only|-or-later|\+)$", ""))
    found = docs.select(F.col(id_column).alias("id"), F.when(text.rlike(_HINT), names).otherwise(none).alias("sentence_ids"),
                        F.when(text.contains("SPDX-License-Identifier"), F.filter(spdx, lambda n: n.isin(*NAMES)))
                        .otherwise(none).alias("spdx"))
    line = F.concat(F.lit(","), F.array_join("sentence_ids", ",,"), F.lit(","))
    fits = [F.when(line.rlike(".*".join(f",{name}," for name in names)), license) for license, names in RULES]
    licenses = F.array_distinct(F.concat(F.array_compact(F.array(*fits)), "spdx"))
    licenses = F.when(F.array_contains(licenses, "BSD-3-Clause"), F.array_remove(licenses, "BSD-2-Clause")).otherwise(licenses)
    return found.select(F.col("id").alias(id_column), "sentence_ids",
                        F.when(F.size("sentence_ids") + F.size("spdx") > 0, licenses).otherwise(none).alias("licenses"))
