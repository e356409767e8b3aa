from __future__ import annotations

import random

from ecolake.llm.line_dedup import without_repeated_lines


def brute_force(rows: list[tuple]) -> dict[int, str]:
    seen, out = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = line.lower().split()
            own = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
            if not any(100 * len(own & other) >= 80 * len(own | other) for other in seen if own):
                kept.append(line)
            if own:
                seen.append(own)
        out[doc_id] = "\n".join(kept)
    return out


def test_lines_equal_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    # Made-up lines: some repeat others exactly, some with a few words changed.
    known = [rng.choices(words, k=rng.randint(0, 60)) for _ in range(60)]
    rows = []
    for doc_id in range(150):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(known)) if rng.random() < 0.6 else rng.choices(words, k=rng.randint(0, 60))
            for _ in range(rng.randint(0, 2) if line else 0):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(" ".join(line))
        rows.append((doc_id, "\n".join(lines)))
    rows.append((500, " ".join(words * 100)))
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(rows)
