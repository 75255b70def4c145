"""Models trained on archived readings and growers' inspection labels."""
