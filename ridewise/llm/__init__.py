"""Operators for preparing text at corpus scale: language identification, quality
classification and rules, near-duplicate removal, source mixing, packing, token counts,
language-model scores, web-archive derivatives and exact vector search."""
