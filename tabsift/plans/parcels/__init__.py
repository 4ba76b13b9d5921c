"""Jobs for the parcel tax roll: profiling, cleaning, splitting and spatial clustering."""
