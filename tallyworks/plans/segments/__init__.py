"""Customer segmentation based on responses to wine offers."""
