"""Main-text extraction from web pages, using boosted trees to classify DOM nodes."""
