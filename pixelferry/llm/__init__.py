"""Operators that turn a web crawl into training data for language models.

Nothing else in the library depends on this package. See ``README.md`` in this directory.
"""

from pixelferry.llm.extraction import extract_main_text, site_templates
from pixelferry.llm.fingerprints import (
    SpotRule,
    match_fingerprints,
    pruned_jaccard,
    spot_signatures,
)
from pixelferry.llm.forest import Forest
from pixelferry.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from pixelferry.llm.linear import SampleBound
from pixelferry.llm.mixing import cyclic_weights, mix_sources, plan_mixture
from pixelferry.llm.packing import (
    batch_by_length,
    collate,
    load_tokenizer,
    tokenize_documents,
)
from pixelferry.llm.quality import drop_low_quality, fit_quality, score_quality
from pixelferry.llm.sharding import interleave_shards, write_shards
from pixelferry.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from pixelferry.llm.vector_search import build_approximation_files, top_k
from pixelferry.llm.warc import WebArchive, write_archive

__all__ = [
    "Forest",
    "SampleBound",
    "SpotRule",
    "WebArchive",
    "batch_by_length",
    "build_approximation_files",
    "collate",
    "cyclic_weights",
    "drop_low_quality",
    "drop_near_duplicates",
    "drop_toxic",
    "extract_main_text",
    "fit_quality",
    "fit_toxicity",
    "interleave_shards",
    "jaccard_classes",
    "load_tokenizer",
    "match_fingerprints",
    "mix_sources",
    "plan_mixture",
    "pruned_jaccard",
    "score_quality",
    "score_toxicity",
    "site_templates",
    "spot_signatures",
    "tokenize_documents",
    "top_k",
    "write_archive",
    "write_shards",
]
