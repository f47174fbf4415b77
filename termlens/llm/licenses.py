"""Single-pass, shuffle-free license detection using one automaton compiled from all templates."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termlens.llm.batches import prepend_space, to_bytes, with_batch_columns
from termlens.llm.license_templates import TEMPLATES, LicenseTemplate
from termlens.llm.template_automaton import TemplateAutomaton

_OUTPUT_SCHEMA = """
    n_words long,
    licenses array<struct<
        label: string, template: string, start_word: long, end_word: long, score: double,
        wording: string
    >>
"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_wildcard_words: int = 20,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in ``text``.

    All required words must match exactly. A wildcard region, such as the copyright holder's name,
    matches up to ``max_wildcard_words`` words. Each match has a ``label``, a ``template``, a
    zero-based word span, the matched text as ``wording``, and a ``score``: the fraction of the
    template's literal words, including optional ones, that matched.

    Matches are sorted by start position, and tied templates are all reported in the order given.
    Null and empty texts have no words or matches, and long texts are not truncated. All rows are
    preserved, including duplicates, and empty input gives empty output. Other columns may be null
    and pass through unchanged, but existing columns with the output names are overwritten.
    """
    markups = [template.markup for template in templates]
    names = pa.array([template.name for template in templates], pa.string())
    labels = pa.array([template.label for template in templates], pa.string())
    scan = partial(
        _scan, TemplateAutomaton.compile(markups, max_wildcard_words), names, labels
    )
    return with_batch_columns(docs, col("text").cast("string"), _OUTPUT_SCHEMA, scan)


def _scan(
    automaton: TemplateAutomaton, names: pa.Array, labels: pa.Array, texts: pa.Array
) -> list:
    data, byte_offsets = to_bytes(prepend_space(texts))
    symbols, word_starts, word_ends = automaton.read_words(data)
    word_offsets = word_starts.searchsorted(byte_offsets)
    matches = automaton.find(symbols, word_offsets)

    first_word = word_offsets[word_offsets.searchsorted(matches.start, "right") - 1]
    spans = zip(word_starts[matches.start], word_ends[matches.end - 1])
    matched_texts = [
        data[start:end].tobytes().decode(errors="replace") for start, end in spans
    ]
    match_batch = pa.record_batch(
        {
            "label": labels.take(matches.template),
            "template": names.take(matches.template),
            "start_word": matches.start - first_word,
            "end_word": matches.end - first_word,
            "score": matches.literal_words / automaton.fullest[matches.template],
            "wording": pa.array(matched_texts, pa.string()),
        }
    )
    match_offsets = matches.start.searchsorted(word_offsets)
    licenses = pa.ListArray.from_arrays(match_offsets, match_batch.to_struct_array())
    return [np.diff(word_offsets), licenses]
