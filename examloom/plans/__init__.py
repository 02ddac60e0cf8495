"""The five pipeline stages, the cycle that combines them, and stateless recommendation."""
