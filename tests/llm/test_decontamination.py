import re

from farelane.llm.decontamination import benchmark_leaks, contaminated_documents, drop_contaminated
from tests.llm.conftest import prose

# Made-up questions; the second one is shorter than a window.
ITEMS = [
    (1, "A train leaves Paris at 9 and travels 120 km in 2 hours, then another 120 km in 4 hours. How fast was the train?"),
    (2, "Why is the sky blue?"),
    (3, None),
    (5, "Who wrote Hamlet?"),
    (4, "Tom has 5 apples. Tom buys 3 pears. How many fruits are there?"),
]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    return {(r.doc_id, r.item_id) for r in contaminated_documents(docs, items).collect()}


def test_finds_verbatim_and_reparameterised_questions(spark):
    again = "A train leaves Lyon at 7 and travels 300 miles in 5 hours, then another 300 miles in 6 hours. How fast was the train?"
    mixed = "A train leaves Lyon at 7 and travels 300 miles in 5 hours, then another 80 kg in 6 days. How fast was the train?"
    texts = [f"{prose(1, 40)}\n{ITEMS[0][1]} {prose(2, 40)}", f"{prose(3, 30)} {again}", mixed, prose(4, 90), "A train leaves Paris at 9 sharp.", None, ""]
    assert found(spark, texts) == {(0, 1), (1, 1)}


def test_each_copy_has_values_of_its_own(spark):
    again = "A train leaves Lyon at 7 and travels 300 miles in 5 hours, then another 300 miles in 6 hours. How fast was the train?"
    texts = [f"{ITEMS[0][1]} {again}", f"{prose(5, 30)} {again} {prose(6, 50)} {ITEMS[0][1]}"]
    assert found(spark, texts) == {(0, 1), (1, 1)}


def test_names_may_start_sentences_and_copies_may_change_case(spark):
    texts = [
        "Anna has 5 apples. Anna buys 3 pears. How many fruits are there?", ITEMS[0][1].lower(), f"{prose(7, 20)} {ITEMS[0][1].upper()}",
        f"They asked: {ITEMS[4][1].lower()}", "Anna has 5 apples. Eve buys 3 pears.", "ANNA HAS 7 APPLES. ANNA BUYS 9 PEARS. HOW MANY FRUITS ARE THERE?",
    ]
    assert found(spark, texts) == {(0, 4), (1, 1), (2, 1), (3, 4), (5, 4)}


def test_items_shorter_than_a_window(spark):
    texts = ["Why is the sky blue?", f"{prose(8, 20)} They ask why is the sky blue and {prose(9, 20)}", "Why is the sky", "blue?", "WHO WROTE HAMLET", "Who wrote Faust?"]
    assert found(spark, texts) == {(0, 2), (1, 2), (4, 5)}


def test_finds_exactly_the_documents_that_hold_an_item(spark, sf1):
    docs = spark.read.parquet(f"{sf1}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf1}/benchmark.parquet").collect()
    plain = lambda text: re.sub(r"\W+", " ", text).lower()  # some texts were turned to capitals or strewn with signs
    texts = {d.doc_id: plain(d.text) for d in docs}
    want = {(key, b.item_id) for b in items for key, text in texts.items() if plain(b.text).strip() in text}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf1).collect()} == want


def test_odd_rows_and_other_columns(spark, odd_docs):
    items = odd_docs.where("doc_id = 1")
    kept = drop_contaminated(odd_docs, items.selectExpr("doc_id item_id", "text"))
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count() - 3  # also the copy in capitals
    assert drop_contaminated(odd_docs.limit(0), items.selectExpr("doc_id item_id", "text")).count() == 0
    assert drop_contaminated(odd_docs, items.selectExpr("doc_id item_id", "text").limit(0)).count() == odd_docs.count()
