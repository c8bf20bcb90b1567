"""Main text extraction from web pages, using gradient-boosted trees to classify DOM nodes."""

from lintel.llm.extraction.articles import extract_articles, fit_extractor
from lintel.llm.extraction.layouts import labelled_layouts

__all__ = ["extract_articles", "fit_extractor", "labelled_layouts"]
