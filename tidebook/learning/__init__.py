"""Models trained on the marts: forecasting, weight and species group imputation, segmentation and recommendation."""
