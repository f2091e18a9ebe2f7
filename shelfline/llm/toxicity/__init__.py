"""Toxicity scoring with weak supervision.

Many cheap labeling functions each flag some texts. A generative label model estimates their
accuracies and correlations from their joint votes, and turns the votes into soft labels. A linear
classifier is trained on those labels, so it also learns terms that no labeling function covers.
"""
