"""Jobs for postal codes and the kindergarten directory."""
