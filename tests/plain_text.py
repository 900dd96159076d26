"""The text rules in plain Python, to recompute what jobs return."""

import regex

TOKEN = regex.compile(r"[cf]#|c\+\+|[\p{L}\p{N}]+(?:[-._][\p{L}\p{N}]+)*+|'\p{L}+|[^ \t\n\r\f\p{L}\p{N}]")


def tokens(text):
    return TOKEN.findall(text.lower())


def sentence_tokens(body):
    pieces = regex.split(r"(?<=[.!?])[ \t\n\r\f\v]+", body.lower())
    return [tokens(p) for p in pieces if p.strip(" \t\n\r\f\v")]


def sentence_class(words, lexicon):
    if len(words) > 70:
        return 2
    signed = (-lexicon.get(w, 0) if i and words[i - 1] in ("not", "no", "never", "'t") else lexicon.get(w, 0) for i, w in enumerate(words))
    return min(4, max(0, 2 + sum(signed)))


def legacy_sentiment(classes):
    return sum(classes) // (2 * len(classes) - 1) if classes else 2


def is_number(text):
    return text is not None and regex.fullmatch(r"-?[0-9]+", text) is not None and -(2**63) <= int(text) < 2**63


def importable(row, communities):
    """Whether a raw comment has all fields that the import needs."""
    fields = row.author is not None and all(map(is_number, (row.created_utc, row.score, row.gilded)))
    return fields and row.body is not None and row.subreddit is not None and row.subreddit.lower() in communities
