"""Keyword matching against regular expressions."""

import random
import re

from stagecraft.operators.matching import like_any


def plain_like(text: str, keyword: str) -> bool:
    return re.search("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in keyword), text, re.S) is not None


def test_like_any_matches_as_patterns_do(spark):
    rnd = random.Random(6)
    made = lambda letters, most: "".join(rnd.choice(letters) for _ in range(rnd.randint(0, most)))
    texts = [made("abB_%\\.é\n", 7) for _ in range(300)] + ["", "😀a", "late-upload_1.csv", "x" * 5000 + "late_upload"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0], None])], "id int, name string")
    sets = [["late_upload"], ["a%b", None, "éB."], ["\\", "%%a_b%"], ["____", "zzz"], ["%_%__"], [""], [None], []]
    for keywords in sets + [[made("abB_%\\.é", 6) or "ab" for _ in range(3)] for _ in range(4)]:
        got = like_any(rows, "name", spark.createDataFrame([(k,) for k in keywords], "keyword string"))
        want = {i for i, t in enumerate([*texts, texts[0]]) if any(k is not None and plain_like(t, k) for k in keywords)}
        found = [r.id for r in got.collect()]
        assert len(found) == len(want) and set(found) == want, keywords
