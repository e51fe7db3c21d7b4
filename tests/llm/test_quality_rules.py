import re
from collections import Counter

from farelane.llm.quality_rules import BASE, MEASURES, RULES, STANDARD, Policy, ablation, keep_good, ledger, measure, quality_decisions
from tests.llm.conftest import TEXTS, prose


def slow_measure(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark, sf01):
    texts = [t for _, t in TEXTS] + [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").collect()]
    for text in texts:
        assert measure(text)[:5] == slow_measure(text)


def test_query_decides_by_the_base_rules(spark, odd):
    texts = Counter((r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect())
    want = Counter()
    for (key, text), n in texts.items():
        m = slow_measure(text)
        want[(key, *m, m[0] < 20 or 100 * m[4] > 30 * m[0])] += n
    got = quality_decisions(spark, odd).collect()
    assert Counter((r.doc_id, *[r[m] for m in MEASURES[:5]], r.base_failed) for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)


def test_ledger_agrees_with_the_labels(spark, sf1):
    """Junk is caught and good texts stay, on texts long enough to judge."""
    labels = spark.read.parquet(f"{sf1}/labels.parquet").select("doc_id", "quality")
    rows = quality_decisions(spark, sf1).where("n_words >= 20").join(labels, "doc_id").groupBy("quality").agg({"kept": "max"})
    assert rows.count() == 2
    found = quality_decisions(spark, sf1).where("n_words >= 20").join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    n = {(r.quality, r.kept): r["count"] for r in found}
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) > 0.995
    assert n[0, False] / (n[0, False] + n.get((0, True), 0)) > 0.9


def test_odd_rows_and_other_columns(spark, odd_docs):
    assert ledger(odd_docs).count() == len(TEXTS)
    kept = keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 7, 9]
    assert ledger(odd_docs.limit(0)).count() == keep_good(odd_docs.limit(0)).count() == 0


def test_ablation_counts_what_each_rule_costs(spark):
    texts = [prose(1, 30), "few words", "$$ " * 30, prose(2, 30) + " $" * 9]
    entries = ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    both = Policy("two", ("too_few_words", "many_symbols"))
    rows = {r.rule: (r.fails, r.fails_alone) for r in ablation(entries, both).collect()}
    assert rows == {"too_few_words": (1, 1), "many_symbols": (2, 2)}
    assert {r.rule for r in ablation(entries, STANDARD).collect()} == set(RULES)
    assert BASE.mask == 3
