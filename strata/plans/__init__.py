"""The customer and address registry: rule sets, layers and jobs."""
