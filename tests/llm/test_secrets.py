"""Secret scan against plain patterns and planted strings.  All credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

from ridewise.llm import secrets

PLAIN = {
    "assign": r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
              r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 12, "access": 18, "hex": 16}[kind]:
                found.append((m.start(), list(PLAIN).index(kind), f"{kind}:{m.start()}:{m.end()}"))
    return found


def test_known_forms_equal_plain_patterns(spark):
    rng = random.Random(12)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", ": ", " = ", '"', "'", "=", "AKIA", "AKIAAKIA", " ", "\n", "é🙂",
             "0123456789abcdef", "abc", "ABCDEFGHIJKLMN", "ſecret", "x" * 12, "f" * 9, "password: token: abcdefghijklm"]
    texts = [None, "", "token=" + " " * 50_000] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(800)]
    texts += texts[-3:] + ["word " * 60_000 + "token = abcdefghijkl0"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r["doc_id"]: r for r in secrets.find_secrets(docs.repartition(4)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = plain_spans(text or "")
        kinds = [kind for _, kind, _ in found]
        base = ",".join(span for _, _, span in sorted(found))
        assert [rows[i]["n_assign"], rows[i]["n_access"], rows[i]["n_hex"]] == [kinds.count(k) for k in range(3)]
        assert rows[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(rows[i]["spans"].split(","))
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_new_strings_near_sensitive_words():
    rng = random.Random(5)
    letters = string.ascii_letters + string.digits
    forms = ["Authorization: Bearer {}\nretries = 3", "credential for the build is {} since May", "private_signature -> {}!"]
    caught = 0
    for i in range(200):
        value = "".join(rng.choice(letters) for _ in range(rng.choice([24, 32, 64])))
        text = f"host = example.org # {i}\n" + forms[i % 3].format(value) + f"\nsee also {value}"
        start = text.index(value)
        caught += (start, start + len(value), "novel") in secrets.new_strings(text, [])
    assert caught >= 196
    harmless = ["the key is com.example.service.AuthorizationHandler2 here", "access /usr/local/share/certificates/v2",
                "private getPrivateKeyFromRepositoryV2()", "auth XXXXXXXXXXXXXXXXXXXXXXXX1", "token SESSION_TIMEOUT_SECONDS_30",
                "basic Donaudampfschifffahrtsgesellschaft", "no sensitive word: q8Zx72LmPp03RtYw9Qs4"]
    assert not [t for t in harmless if secrets.new_strings(t, [])]
