"""Documents made up for the tests, with names and numbers that belong to nobody."""

import random

#: Some columns have names that the jobs use themselves.
COLUMNS = "doc_id long, text string, source string, n_chars long, spans string, component string, start int, n long"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(3, 8))) for _ in range(words))


def odd_documents() -> list[tuple]:
    shared = prose(1, 90)
    texts = [
        None, "", "   \n\t ", "one", "two words", shared, shared, f"{prose(2, 30)} {shared} {prose(3, 30)}",
        f"{prose(4, 50)}\n{shared[:450]}", "same " * 300, "é漢字🙂 " * 150, prose(5, 20000), prose(6, 40), prose(6, 40),
    ]
    return [(k, t, None if k % 5 == 0 else f"site {k % 4}", None if t is None else len(t), "x", "y", 1, 2) for k, t in enumerate(texts)]
