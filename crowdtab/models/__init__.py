"""Models trained on warehouse data: weighted consensus, rankings, predictions and recommendations."""
