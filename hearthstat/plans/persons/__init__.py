"""Person model predicting whether a married woman has a child: features, scoring, explainability and serving."""
