"""Document scoring with small neural networks trained on the corpus itself."""
