"""Differences between sources against plain sums over all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import source_audit
from tessera.llm.source_audit import audit_sources


def plain_audit(rows, least, top):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(found)
        seen[lang].update(set(found))
        groups[lang].add(source)
    result = set()
    for lang, sources in groups.items():
        kept = [w for w, n in seen[lang].items() if n >= least]

        def shares(f):
            total = sum(f[w] for w in kept)
            return {w: 1 + 10**9 * (f[w] + 2) // (total + 2 * len(kept)) for w in kept}

        def ranked(source, part, values, most=None):
            order = sorted(values, key=lambda x: (-x[1], x[0].encode()))[:most]
            result.update((lang, source, part, item, value, i) for i, (item, value) in enumerate(order, 1))

        share = {s: shares(counts[lang, s]) for s in sources}
        overall = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in share.items():
            ranked(s, "pair", [(o, sum((p[w] - q[w]) ** 2 // (p[w] + q[w]) for w in kept)) for o, q in share.items() if o != s])
            ranked(s, "term", [(w, (p[w] - overall[w]) ** 2 // (p[w] + overall[w])) for w in kept
                               if counts[lang, s][w] and p[w] > overall[w]], top)
    return result


@pytest.mark.parametrize("least, top, task", [(10, 10, 4_000_000), (2, 3, 40)])
def test_differences_equal_plain_sums(spark, monkeypatch, least, top, task):
    monkeypatch.setattr(source_audit, "TASK_COUNTS", task)
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 2000)
    rng = random.Random(top)
    words = ["the", "The", "of", "élan", "日本", "ß", "É", "x", "Y", "rare", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice([" ", "-", "\n", "1"]).join(rng.choices(words, k=rng.randint(0, 30))),
             rng.choice(["en", "en", "de", None, ""]), rng.choice(["hot", "hot", "a", "b", "ç", None])) for _ in range(200)]
    rows += [(None, "en", "no terms"), ("12 34", "xx", "alone"), ("long " * 5000, "en", "b"), ("alone", "zz", "one"),
             ("", "zz", "two")] + [("copy of a text", "de", "a")] * 12
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS term", "2 AS id")
    found = [tuple(r) for r in audit_sources(docs.repartition(3), least_documents=least, top_terms=top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, least, top)
    assert audit_sources(docs.limit(0)).count() == 0
