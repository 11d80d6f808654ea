"""Customer segmentation and retention analytics for travel-booking data, on Spark."""

from wayfare.config import DEFAULT_CONFIG, SegmentationConfig

__all__ = ["DEFAULT_CONFIG", "SegmentationConfig"]
