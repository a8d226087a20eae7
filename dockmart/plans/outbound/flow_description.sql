-- What a header's flow code stands for.
MAP {
    'C1': 'CA', 'EDO': 'Export Doc (GB Malpensa)', 'ESD': 'Export Doc & Stop&Go', 'EXP': 'Export Doc (Internal)',
    'FCA': 'FCA/EXW', 'FES': 'EXW - Export Doc & Stop', 'FEX': 'EXW - Export Doc', 'FOG': 'FCA + OK to Ship',
    'FOS': 'FCA + OK to Ship & Stop&G', 'FSG': 'FCA + Stop&Go', 'HAL': 'Hallmarking',
    'MTM': 'Make to Order, Make to Measure', 'VAN': 'Vanilla', 'VIN': 'Invoice Required', 'VOK': 'OK to Ship',
    'VOS': 'Stop & GO & OK to Ship', 'VSI': 'Invoice Required & Stop', 'VST': 'Vanilla Stop & GO',
    'WAN': 'do not delete', 'WTP': 'do not delete'
}[flow]
