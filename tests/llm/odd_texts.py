"""Small made-up texts with what real tables hold now and then."""

from __future__ import annotations

WORDS = "the of stone river walks under bright heavy seldom garden paper wind and or letter moves quiet".split()


def prose(seed: int, n: int) -> str:
    """``n`` words that depend on ``seed`` alone."""
    value, out = seed * 7919 + 17, []
    for _ in range(n):
        value = (value * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[value % len(WORDS)] + str(value // 1000 % 97))
    return " ".join(out)


ODD = [
    None, "", " \t\n", "one", "Two words", "don't STOP now　Été ΣΟΣ", "a  b\n\n  c \n d\r\n",
    "<|endoftext|>x<|startoftext|> y", "\U0001f600\U0001f600 !?#$ 12345", "x" * 3000, prose(1, 5000), prose(2, 60), prose(2, 60),
]


def documents(spark, texts=ODD):
    """Documents with ids from 0, a clashing extra column, and NULL and repeated sources."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
