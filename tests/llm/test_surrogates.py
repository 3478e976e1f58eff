"""Surrogates of long secrets, long names and crowded forms. All data are made up."""

from tradelens.llm import surrogates


def replaced(spark, texts):
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key")
    return [r["text"] for r in rows.orderBy("doc_id").collect()]


def test_entities_are_replaced_whole(spark):
    # Made-up secrets and names.
    secret = "Qz7" * 200
    texts = [f"token={secret} end", "Mrs Anna Maria Keller came. Keller left.", "Mr John F. Miller and Herr Otto von der Heide", "Keller is a cellar"]
    out = replaced(spark, texts)
    assert "Qz7Qz7" not in out[0] and len(out[0]) == len(texts[0]) and out[0].endswith(" end")
    assert not any(w in out[1] for w in ("Anna", "Maria", "Keller"))
    assert out[1].split(" came")[0].split()[-1] == out[1].split(". ")[1].split()[0]
    assert not any(w in out[2] for w in ("John", "F.", "Miller", "Otto", "Heide")) and " and Herr " in out[2]
    assert out[3] == texts[3]


def test_crowded_forms_stay_distinct(spark):
    # Made-up phone numbers: all that share the part that is kept.
    numbers = [f"+100{i:02}" for i in range(100)]
    out = replaced(spark, numbers)
    assert len(set(out)) == 100 and not set(out) & set(numbers)
