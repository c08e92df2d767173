"""Models trained on posts: recommendations, forecasts, segmentation, embeddings and topics."""
