"""Multi-step jobs. Each reads validated inputs and writes one version of an output folder."""
