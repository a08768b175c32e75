"""Models trained on measurements, each with a fit step and a scoring step."""
