"""Plain Python forms of the corpus operators, for comparison on small texts."""

import hashlib
import re
from collections import Counter

SPACE = " \t\n\v\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return [w for w in re.split(r"[ \t-\r]+", text or "") if w]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def contamination(documents: dict, items: dict, size: int = 13) -> dict:
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    out = {}
    for doc, text in documents.items():
        ws, hit, found = cut(text), set(), set()
        for item, passage in items.items():
            iw = cut(passage)
            n = min(size, len(iw))
            for i in range(len(iw) - n + 1 if n else 0):
                for at in range(len(ws) - n + 1):
                    if ws[at : at + n] == iw[i : i + n]:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        out[doc] = (len(ws), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(ws))
    return out


def rule_counts(text: str | None) -> tuple:
    ws = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    seen = Counter(tuple(ws[i : i + 8]) for i in range(len(ws) - 7))
    covered = {j for i in range(len(ws) - 7) if seen[tuple(ws[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    rules = {
        "assign": (r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    out = []
    for k, (kind, (pattern, group, least)) in enumerate(rules.items()):
        for m in re.finditer(pattern, text or "", re.ASCII | (re.IGNORECASE if group else 0)):
            if len(m[group]) >= least:
                out.append((m.start(), k, kind, m.end()))
    return sorted(out)


def near_duplicates(documents: dict, size: int, least: int = 80) -> dict:
    sets = {}
    for doc, text in documents.items():
        ws = words(lower(text or ""))
        sets[doc] = {tuple(ws[i : i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= least * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


def without_repeats(documents: dict, size: int = 50) -> dict:
    seen, out = set(), {}
    for doc in sorted(documents):
        ws = words(documents[doc])
        own = [tuple(ws[i : i + size]) for i in range(len(ws) - size + 1)]
        gone = {j for i, w in enumerate(own) if w in seen for j in range(i, i + size)}
        seen |= set(own)
        out[doc] = (len(ws), len(gone), sha(" ".join(w for i, w in enumerate(ws) if i not in gone)))
    return out


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(text: str | None) -> list[tuple[int, int, str, int]]:
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    }
    return sorted((m.start(), k, kind, m.end()) for k, (kind, (p, ok)) in enumerate(rules.items()) for m in re.finditer(p, text or "") if ok(m[0]))
