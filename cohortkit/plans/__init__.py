"""Card rollout analyses, composed from the operators. They do no direct file I/O."""
