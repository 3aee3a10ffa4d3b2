SELECT * FROM {flat_spins} AS f WHERE dataset IN ('hall-a-main', 'annex-p00-m0002', ' tower-p00-m0004')
