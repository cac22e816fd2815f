"""A plain-Python version of the rank model, for checking the Spark jobs."""

from __future__ import annotations

import numpy as np


def resplit(links: list[str]) -> list[str]:
    parts = "".join(x + "//" for x in links).split("//")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def rank(rows: list[tuple[str, list[str]]], alpha: float, iterations: int, compat: bool = False) -> dict[str, float]:
    n = len(rows)
    if compat:
        a = np.float32(alpha)
        oma, jump = float(np.float32(1) - a), float(a / np.float32(n))
    else:
        oma, jump = 1.0 - alpha, alpha / n
    kept: dict[str, list[str]] = {}
    for title, links in rows:
        if links and (title not in kept or links > kept[title]):
            kept[title] = links
    targets = {t: (resplit(l) if compat else l) for t, l in kept.items()}
    received: dict[str, float] = {}
    for title, links in rows:
        r = 1.0 / n
        if not links:
            received[title] = received.get(title, 0.0) + r
            continue
        tg = resplit(links) if compat else links
        for d in tg:
            received[d] = received.get(d, 0.0) + r / len(tg)
    ranks = {v: oma * received.get(v, 0.0) + jump for v in kept}
    for _ in range(iterations - 1):
        received = {}
        for u, r in ranks.items():
            if compat and r == 1.0:
                r = 1.0 / n
            tg = targets[u]
            for d in tg:
                received[d] = received.get(d, 0.0) + r / len(tg)
        ranks = {v: oma * received.get(v, 0.0) + jump for v in kept}
    return ranks
