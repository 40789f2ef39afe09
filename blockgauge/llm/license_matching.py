"""License notice detection using sparse TF-IDF cosine similarity against templates."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

# Every notice has at least one line that matches one of these keywords, ignoring case.
LICENSE_KEYWORD_PATTERN = r"licen[sc]|copyright|permission|warrant|distribut|public domain|creative commons|cc.by|cc0"

# Boilerplate words that do not help distinguish between licenses.
STOP_WORDS = frozenset(
    """a an and are as at available code details distributed file for identifier in is it licensed
    of or project released see spdx terms the this to under v version work""".split()
)

HAS_LICENSE_KEYWORD = re.compile(LICENSE_KEYWORD_PATTERN, re.IGNORECASE).search
HAS_TERM = re.compile(r"[^\W_]").search
TERM_PATTERN = re.compile(r"[^\W\d_]+?(?=v\d)|[^\W\d_]+|\d+(?:\.\d+)*")

# Copyright lines are stripped because they identify the copyright holder, not the license.
COPYRIGHT_LINE_PATTERN = re.compile(
    r"^[^\w\n]*copyright (?:\(c\)|©|\d)(?!.*licen[sc]).*", re.MULTILINE
)


def count_terms(text: str) -> Counter[str]:
    """Count lowercased words and version numbers. ``GPLv2`` and ``GPL-2.0`` give the same terms."""
    terms = TERM_PATTERN.findall(
        COPYRIGHT_LINE_PATTERN.sub("", text.lower()).replace("licenc", "licens")
    )
    return Counter(term.removesuffix(".0") for term in terms if term not in STOP_WORDS)


def find_candidate_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate notice spans: keyword lines, their paragraphs, and runs of such paragraphs."""
    lines = re.finditer(r"[^\n]*\n|[^\n]+", text)
    paragraphs = (
        list(group)
        for has_content, group in groupby(lines, _has_content)
        if has_content
    )
    with_keyword_lines = (
        (lines, [line for line in lines if HAS_LICENSE_KEYWORD(line[0])])
        for lines in paragraphs
    )
    for has_keyword, group in groupby(
        with_keyword_lines, lambda paragraph: bool(paragraph[1])
    ):
        if has_keyword:
            group = list(group)
            spans = {
                line.span() for _, keyword_lines in group for line in keyword_lines
            }
            spans |= {(lines[0].start(), lines[-1].end()) for lines, _ in group}
            yield from sorted(spans | {(min(spans)[0], max(end for _, end in spans))})


class LicenseMatcher:
    """Match text to licenses using an inverted index of L2-normalized TF-IDF template vectors.

    Document frequencies are computed over the licenses, so the result for a text does not depend on
    the rest of the corpus. Out-of-vocabulary terms get the IDF of a term found in a single license.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        template_terms = [
            (name, count_terms(text))
            for name in sorted(templates)
            for text in templates[name]
        ]
        doc_freqs = Counter(
            term
            for _, term in {(name, t) for name, terms in template_terms for t in terms}
        )
        self._rarest = 1 + math.log(max(len(templates), 1))
        self._idf = {
            term: self._rarest - math.log(count) for term, count in doc_freqs.items()
        }
        self._names = [name for name, _ in template_terms]
        self._postings = defaultdict(list)
        for template_id, (_, terms) in enumerate(template_terms):
            for term, weight in self._unit_vector(terms).items():
                self._postings[term].append((template_id, weight))

    def nearest(self, terms: Counter[str]) -> tuple[str | None, float]:
        """Return the closest template's license and cosine similarity, breaking ties by name."""
        similarities: defaultdict[int, float] = defaultdict(float)
        for term, weight in self._unit_vector(terms).items():
            for template_id, template_weight in self._postings.get(term, ()):
                similarities[template_id] += weight * template_weight
        if not similarities:
            return None, 0.0
        best_id = min(
            similarities,
            key=lambda template_id: (-round(similarities[template_id], 9), template_id),
        )
        return self._names[best_id], round(similarities[best_id], 9)

    def find(self, text: str, min_similarity: float) -> dict | None:
        """Return the highest-scoring passage that meets ``min_similarity``, or None.

        Scores are weighted by term count, so a full notice outranks a brief mention of another
        license. Ties go to the first passage.
        """
        best_match, best_score = None, 0.0
        for start, end in find_candidate_passages(text):
            terms = count_terms(text[start:end])
            name, similarity = self.nearest(terms)
            score = similarity**2 * terms.total()
            if similarity >= min_similarity and score > best_score:
                best_match = {
                    "license": name,
                    "similarity": similarity,
                    "start": start,
                    "end": end,
                }
                best_score = score
        return best_match

    def _unit_vector(self, terms: Counter[str]) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count)) * self._idf.get(term, self._rarest)
            for term, count in terms.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _has_content(line: re.Match) -> bool:
    """Check for alphanumeric text, so lines with only comment markers also separate paragraphs."""
    return HAS_TERM(line[0]) is not None
