"""Made-up documents for the corpus tests, odd ones included."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size string, digest string, id long, rank int, row string, target string")


def sentence(rng, words=12, vocabulary=400):
    return " ".join(f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(words))


def documents(spark, texts, partitions=3):
    """Rows with the given texts, sources that are partly null, and columns whose names operators also use."""
    rows = [(i, t, ("en", "fr", None)[i % 3], (None, "a", "b", "b")[i % 4], len(t or ""), "x", "y", -1, 7, "z", "t")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def odd_texts():
    """Nulls, empty and blank texts, a very long one, repeats, case variants and unusual white space."""
    rng = random.Random(3)
    plain = [sentence(rng, rng.randrange(1, 90)) for _ in range(60)]
    return [None, "", " ", None, "\n\n", "one", "One", "ONE two", "é É", "a\tb\x0bc\rd", "  lead", "trail  ",
            "it's <|endoftext|> here", "x  <|endoftext|>", "a  b   c\n d", "same text again", "same text again",
            "SAME text AGAIN", " ".join(["long"] * 30_000), " wide space 123 45", *plain, *plain[:10]]
