"""Small made-up corpora with copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, kept string, text_sha256 int"


def corpus(seed: int = 0, docs: int = 60, words: int = 5000) -> list[tuple]:
    """Rows of SCHEMA; its last two columns only clash with names that operators use."""
    rng = random.Random(seed)

    def word() -> str:
        return f"w{rng.randrange(words)}"

    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 35, 49, 50, 51, 120)]
    texts: list[str | None] = [None, "", " \t\n", "one", "tail  space ", "é ß 中文 naïve space", "x " * 300]
    while len(texts) < docs:
        parts = [word() for _ in range(rng.randrange(1, 160))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(parts))
            parts[at:at] = rng.choice(passages)
        texts.append("".join(p + rng.choice([" ", " ", "\n", "  \t"]) for p in parts))
        if rng.random() < 0.2:
            texts.append(texts[rng.randrange(len(texts))])
    rows = [(i * 7 % len(texts), t, "en", "x", 1) for i, t in enumerate(texts)]
    return rows + [(None, texts[-1], None, None, None)]
