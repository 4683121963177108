"""Rating prediction: the factor model, blending with averages, evaluation and recommendations."""
