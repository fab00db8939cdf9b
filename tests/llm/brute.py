"""Plain versions of the corpus operators, for small tables."""

import hashlib
import re
from collections import Counter


def without_repeats(docs: list[tuple[int, str | None]], length: int = 50) -> dict:
    """(bytes, removed, spans, digest of the rest) of each document by id."""
    first: dict[bytes, int] = {}
    texts = [(i, (t or "").encode()) for i, t in docs]
    for i, text in texts:
        for s in range(len(text) - length + 1):
            part = text[s:s + length]
            first[part] = min(first.get(part, i), i)
    out = {}
    for i, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if first[text[s:s + length]] < i:
                gone[s:s + length] = b"\x01" * length
        runs = len([r for r in bytes(gone).split(b"\x00") if r])
        rest = bytes(c for c, g in zip(text, gone) if not g)
        out[i] = (len(text), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    return out


def periodic_runs(words: list, least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, trying every period at every place."""
    out = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if end > start and len(run) >= max(least, times * period) and not any(
                    run[shorter:] == run[:-shorter] for shorter in range(1, period)):
                out.append((start, len(run), period))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_phrase_hits(text: str | None, items: list[tuple], length: int = 10) -> tuple[list[bool], set]:
    """Which words of a text lie in a phrase of a test item, and the items found."""
    words, found = plain_words(text), set()
    hit = [False] * len(words)
    for item, item_text in items:
        test = plain_words(item_text)
        for at in range(max(min(len(test), 1), len(test) - length + 1)):
            phrase = test[at:at + length]
            for start in range(len(words) - len(phrase) + 1):
                if words[start:start + len(phrase)] == phrase:
                    hit[start:start + len(phrase)] = [True] * len(phrase)
                    found.add(str(item))
    return hit, found


test_phrase_hits.__test__ = False


def collocations(rows: list[tuple], longest: int, least: int, best: int) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) from counts of all phrases of all texts."""
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            seen.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in seen.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, phrase[i:j]) for (lang, phrase), a in frequent.items() for i in range(len(phrase))
              for j in range(i + 2, len(phrase) + 1) if j - i < len(phrase) and a >= seen[lang, phrase[i:j]]}
    found = {}
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in inside:
            score, k = min((1000 * a * total[lang] // (seen[lang, phrase[:k]] * seen[lang, phrase[k:]]), k)
                           for k in range(1, len(phrase)))
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(),
                                               seen[lang, phrase[:k]], seen[lang, phrase[k:]]))
    return [(lang, rank + 1, phrase.decode(), -a, left, right, total[lang], -score) for lang, rows in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best])]
