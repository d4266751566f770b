"""Models trained on review text: classification, lexicon learning, clustering, topic modelling and word similarity."""
