"""Benchmark items in texts, against a search for the items' words. All questions are made up for the tests."""

from __future__ import annotations

from blotter.llm import decontamination, queries

ITEM = ("Each morning Anna buys 12 apples for 3 dollars and gives 12 of them to Peter before Anna walks "
        "home along the quiet river bank")


def found(spark, texts: list, items: list) -> dict:
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, ITEM, 1)], "doc_id long, text string, run int")
    bench = spark.createDataFrame([(k, t) for k, t in enumerate(items)] + [(None, ITEM)], "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, bench).collect()}


def test_changed_values_need_consistent_slots(spark):
    changed = ITEM.replace("12", "45").replace("Anna", "Maria").replace("dollars", "euros")
    mixed = changed.replace("gives 45", "gives 46")
    texts = [ITEM, f"before it {ITEM} and after", changed, mixed, ITEM.upper().lower()[:40], "", None, "words " * 50000]
    rows = found(spark, texts, [ITEM, "too short", "", None])
    assert set(rows) == {(0, 0), (1, 0), (2, 0)}
    assert rows[1, 0].verbatim and not rows[2, 0].verbatim


def test_one_edit_costs_only_the_runs_that_hold_it(spark):
    item = f"{ITEM} where {' '.join(f'stone{chr(97 + k)}' for k in range(26))} lie in the cold and shallow water all year"
    once = item.replace("before Anna", "before Hanna")
    rows = found(spark, [once, item], [item])
    runs = len(item.split()) - 4
    assert abs(rows[0, 0].found - (runs - 5) / runs) < 1e-9 and not rows[0, 0].verbatim
    assert rows[1, 0].found == 1 and rows[1, 0].verbatim


def test_names_at_sentence_starts(spark):
    item = "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?"
    rows = found(spark, [item.replace("Tom", "Maria"), f"it says {item[0].lower()}{item[1:]}", item], [item])
    assert rows[0, 0].found == 1 and not rows[0, 0].verbatim
    assert (1, 0) in rows and rows[2, 0].verbatim


def test_names_of_other_lengths(spark):
    longer, longest = ITEM.replace("Anna", "Mary Ann"), ITEM.replace("Anna", "Mary Ann Lee")
    title = "When did World War Two end?"
    rows = found(spark, [ITEM, longer, longest, ITEM.replace("Anna", "Maria"), title], [ITEM, longer, longest, title])
    assert set(rows) == {(d, i) for d in range(4) for i in range(3)} | {(4, 3)}
    assert all(r.found == 1 for r in rows.values())
    assert {k for k, r in rows.items() if r.verbatim} == {(0, 0), (1, 1), (2, 2), (4, 3)}


def test_empty_sides(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(docs, none).count() == 0
    assert decontamination.contaminated(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_whole_table(spark, small_dir):
    docs = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    whole = {(d, i.item_id) for i in items for d, t in docs.items() if i.text in (t or "")}
    rows = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, small_dir).collect()}
    assert whole and whole <= rows
    # What else is found shares most words with the item.
    for d, i in rows - whole:
        words = set(next(x.text for x in items if x.item_id == i).lower().split())
        assert len(words & set(docs[d].lower().split())) > 0.7 * len(words)


def test_items_of_few_words_are_found_word_for_word(spark):
    # Made-up items and texts.
    items = spark.createDataFrame([(1, "Name the largest planet."), (2, "Is Anna 12?"), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Well: name the largest planet. Done."), (2, "Is Maria 15? She is."), (3, "Ask: is Anna 12?"), (4, "planet")],
                                 "doc_id long, text string")
    rows = decontamination.contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.found) for r in rows} == {(1, 1, 1.0), (3, 2, 1.0)}


def test_tables_of_numbers_meet_only_their_own_values(spark):
    # Made-up items and texts.
    numbers = " ".join(str(k) for k in range(100, 140))
    item = f"The yearly totals were {numbers} as the old harbour office wrote in its last report"
    changed = item.replace("10", "77")
    items = spark.createDataFrame([(1, numbers), (2, item), (3, "42")], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(str(k) for k in range(3000, 9000))), (2, f"see {numbers} there"), (3, item), (4, changed), (5, "take 42.")],
                                 "doc_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(rows) == {(2, 1), (3, 1), (3, 2), (4, 2), (5, 3)}
    assert all(r.found == 1 for r in rows.values()) and rows[3, 2].verbatim and not rows[4, 2].verbatim
    runs = decontamination.template_runs(items.withColumnRenamed("item_id", "id"))
    there = spark.sparkContext.broadcast(decontamination.run_filter(runs))
    # The long table of other numbers sends nothing on.
    assert decontamination.template_runs(docs.where("doc_id = 1").withColumnRenamed("doc_id", "id"), there).join(runs, "run").count() == 0
