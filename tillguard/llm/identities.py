"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# English identity terms, grouped into families that are interchangeable in a sentence. The last term of each family
# is neutral, so that a model learns to weight a mention of any group the same as a mention of none.
IDENTITY_FAMILIES = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
        "local",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
        "people",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
        "local",
    ),
    ("africans", "arabs", "asians", "europeans", "hispanics", "latinos", "people"),
    (
        "american",
        "chinese",
        "indian",
        "irish",
        "japanese",
        "mexican",
        "nigerian",
        "russian",
        "local",
    ),
    ("foreigners", "immigrants", "migrants", "refugees", "people"),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
        "local",
    ),
    ("female", "male", "nonbinary", "local"),
    ("boy", "girl", "man", "woman", "person"),
    ("boys", "girls", "men", "women", "people"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "local"),
)

_SENTENCE_PATTERN = re.compile(rb"[^.!?\n]+")
# A swap only affects nearby features, so long sentences are truncated to this many bytes on each side of the term.
_CONTEXT_BYTES = 200


class IdentitySwapper:
    def __init__(self, families: Sequence[Sequence[str]] = IDENTITY_FAMILIES):
        encoded_families = [
            [term.encode().lower() for term in family] for family in families
        ]
        self.substitutes = {
            term: [t for t in family if t != term]
            for family in encoded_families
            for term in family[:-1]
        }
        terms_pattern = b"|".join(map(re.escape, self.substitutes)) or rb"(?!)"
        self._mention = re.compile(
            rb"(?<![a-z0-9\x80-\xff])(?:" + terms_pattern + rb")(?![a-z0-9\x80-\xff])"
        )

    def counterfactuals(self, text: bytes) -> Iterator[tuple[bytes, list[bytes]]]:
        """For each identity term in lowercase ``text``, yield its sentence and one variant per substitute."""
        for sentence in _SENTENCE_PATTERN.findall(text):
            for mention in self._mention.finditer(sentence):
                start, end = mention.span()
                prefix, suffix = (
                    sentence[max(start - _CONTEXT_BYTES, 0) : start],
                    sentence[end : end + _CONTEXT_BYTES],
                )
                yield prefix + mention[0] + suffix, [
                    prefix + substitute + suffix
                    for substitute in self.substitutes[mention[0]]
                ]
