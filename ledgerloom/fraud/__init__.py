"""Rule-based fraud detection over landed transactions."""
