"""Short benchmark items are found as whole words only, and never cost a document its place.  All texts are made up for the tests."""

import re

from tradelake.llm import decontamination

TEXTS = ["", "Blue whale!", "the blue  whale, again", "a blue whales song", "true blue whale", "blue", "whale blue whale", "sky-blue whale"]


def test_short_items_are_found_as_whole_words(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "blue whale"), (2, " Blue. "), (3, "!?")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).selectExpr("doc_id", "inline(leaks)").collect()
    expected = set()
    for doc, text in enumerate(TEXTS):
        words = re.findall("[a-z]+", text.lower())
        for item, sought in ((1, ["blue", "whale"]), (2, ["blue"])):
            places = [i for i in range(len(words)) if words[i : i + len(sought)] == sought]
            if places:
                expected.add((doc, item, 0, places[0], places[0] + len(sought) - 1, True))
    assert {tuple(x) for x in found} == expected and len(found) == len(expected)
