"""Topic monitoring: consumer offsets, offset gaps and high-volume senders."""
