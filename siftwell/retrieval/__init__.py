"""Question answering components: encoders, the corpus, routing, prompts and model replies."""
