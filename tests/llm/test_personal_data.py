import hashlib
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm.personal_data import document_personal_data, find_personal, personal_spans, redact
from tests.llm.conftest import prose

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in found.split("."))
    if kind == 2:
        total = sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def slow_find(text):
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if valid(k, m[0]))


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab@.@.-_+0123 ()é\n"), max_size=40))
def test_finds_what_the_patterns_find(text):
    assert find_personal(text) == slow_find(text)


def test_made_up_values():
    text = "card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (555) 010-0199; 10.0.0.256 10.0.0.255; a@b.c@d.e"
    assert find_personal(text) == slow_find(text)
    assert [k for _, k, _ in find_personal(text)] == [2, 3, 1, 0]
    assert find_personal("a" * 200_000 + "@ " + "1" * 200_000) == []


def test_query_on_all_texts(spark, odd):
    names = ["email", "ip", "card", "phone"]
    want = Counter()
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        spans = slow_find(r.text)
        listed = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)
        want[(r.doc_id, *[sum(k == i for _, k, _ in spans) for i in range(4)], hashlib.sha256(listed.encode()).hexdigest())] += 1
    rows = document_personal_data(spark, odd).collect()
    assert Counter(tuple(r)[:6] for r in rows) == want
    assert all(r.spans == "" for r in rows if not any(r[1:5]))


def test_terms_that_give_a_value_away_are_removed(spark):
    """A made-up nickname that only ever stands by one address discloses it; common words do not."""
    near = [f"{prose(k, 30)} write to zaphod at z@mail.example or wait, the office {prose(k + 50, 30)}" for k in range(5)]
    texts = near + [f"the office will write to you or wait at home {prose(k + 100, 40)}" for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in personal_spans(docs).collect()}
    for k, text in enumerate(near):
        assert [text[t.start : t.end] for t in rows[k].terms] == ["zaphod"]
    assert not any(rows[k].terms for k in range(5, len(texts)))
    cleaned = {r.doc_id: r.text for r in redact(docs).collect()}
    assert "write to  at [EMAIL] or wait" in cleaned[0]
    assert all(cleaned[k] == texts[k] for k in range(5, len(texts)))


def test_disclosing_terms_are_replaced_wherever_they_stand(spark):
    """The made-up nickname also stands far from the address, and in a text without it."""
    near = [f"{prose(k, 30)} write to zaphod at z@mail.example or wait, the office {prose(k + 50, 30)}" for k in range(8)]
    texts = [f"{near[0]} Zaphod left.", "We met ZAPHOD there.", *near[1:]] + [f"the office will write to you or wait at home {prose(k + 100, 40)}" for k in range(300)]
    cleaned = {r.doc_id: r.text for r in redact(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert not any("zaphod" in text.lower() for text in cleaned.values())
    assert cleaned[1] in ("We met [TERM] there.", "We met  there.")
    assert all(cleaned[k] == texts[k] for k in range(9, len(texts)))


def test_odd_rows_and_other_columns(spark, odd_docs):
    out = redact(odd_docs)
    assert out.columns == odd_docs.columns
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, odd_docs.collect()))
    assert redact(odd_docs.limit(0)).count() == personal_spans(odd_docs.limit(0)).count() == 0
